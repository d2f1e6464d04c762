"""Column expressions that mine logged SQL scripts with patterns.

These are not a SQL parser: they cover the statement shapes that scheduled
warehouse scripts use (DML and DDL on ``schema.table`` names, CTEs, comments,
quoted literals).  Statements the patterns cannot read reliably are flagged by
``reject_reason`` so that callers can route them elsewhere instead of mining
wrong edges.

Patterns avoid nested repeated groups over long inputs (each repetition of a
group costs a stack frame in the JVM regex engine); runs of plain characters
are matched possessively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a quoted literal or identifier is kept; '--' line comments and '/* */' block comments are dropped
COMMENT = r"""('[^']*+'|"[^"]*+")|--[^\n]*+|/\*[\s\S]*?\*/"""
# one statement: quoted text or characters other than ';' and quotes
STATEMENT = r"""((?:'[^']*+'|"[^"]*+"|[^;'"]++)++)"""
QUOTED = "'[^']*+'|\"[^\"]*+\""
SINGLE_QUOTED = r"'[^']*+'"

_ID = r'(?:"[^"]++"|[\p{L}_][\p{L}\p{N}_$]*+)'
# a table name with up to a schema and a database before it
NAME = rf"({_ID}(?:\.{_ID}){{0,2}}+)"
# a word that may stand before a table's name
_ONLY = r"(?:only\s++)?+"
QUALIFIED = rf"({_ID}\.{_ID})(?!\.)"

VERBS = ["insert", "update", "delete", "merge", "truncate", "create", "drop", "alter", "select"]
WRITE_VERBS = ["insert", "update", "delete", "merge", "truncate", "create"]


_CTE = rf"{_ID}\s*+(?:\(\)\s*+)?as\s++(?:not\s++)?(?:materialized\s++)?\(\)"
# WITH [RECURSIVE] cte [, cte]* with emptied parentheses
WITH_LIST = rf"(?i)^with\s++(?:recursive\s++)?{_CTE}(?:\s*+,\s*+{_CTE})*+\s*+"
# the head of an anonymous code block, up to its first statement
BLOCK_HEAD = r"(?is)^do\s++\$\w*\$.*?\bbegin\s++"

# what decides where commas and FROM belong; see ``clause_fault``
_CLAUSES = (rf"(?i)\bdistinct\s++from\b|\b(?:extract|substring|trim)\s*+\(|[()\[\]]|\bfrom\b(?:\s++{_ID}\.{_ID})?"
            rf"|,\s*+{_ID}(?:\.{_ID})*+(?!\s*+\()"
            r"|\b(?:where|group|having|window|order|limit|offset|fetch|union|except|intersect|select|set|values|returning|for)\b")


def strip_comments(sql) -> Column:
    sql = F.col(sql) if isinstance(sql, str) else sql
    return F.when(sql.contains("--") | sql.contains("/*"), F.regexp_replace(sql, COMMENT, "$1")).otherwise(sql)


def has_unbalanced_quote(sql: Column) -> Column:
    """True when a quote has no closing partner (balanced quoted runs removed, a quote remains)."""
    return (sql.contains("'") | sql.contains('"')) & F.regexp_replace(sql, QUOTED, "").rlike("['\"]")


def split_statements(sql: Column) -> Column:
    """Array of trimmed, non-empty statements split at semicolons outside quotes."""
    quoted = sql.contains("'") | sql.contains('"')
    pieces = F.when(quoted, F.regexp_extract_all(sql, F.lit(STATEMENT), 1)).otherwise(F.split(sql, ";"))
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    return F.filter(trimmed, lambda s: s != "")


def blank_literals(stmt: Column) -> Column:
    """Replace single-quoted string literals with '' so their text is never mined."""
    return F.regexp_replace(stmt, SINGLE_QUOTED, "''")


def outer_text(blanked: Column) -> Column:
    """A statement with everything inside parentheses removed, however deep they nest.

    ``blanked`` is the statement with blanked literals.
    """
    tokens = F.regexp_extract_all(blanked, F.lit(r"[()]|[^()]++"), 0)
    state = lambda depth, text: F.struct(depth.alias("depth"), text.alias("text"))

    def step(s: Column, x: Column) -> Column:
        depth, text = s["depth"], s["text"]
        return (F.when(x == "(", state(depth + 1, F.when(depth == 0, F.concat(text, F.lit("("))).otherwise(text)))
                .when(x == ")", state(F.greatest(depth - 1, F.lit(0)), F.when(depth == 1, F.concat(text, F.lit(")"))).otherwise(text)))
                .otherwise(state(depth, F.when(depth == 0, F.concat(text, x)).otherwise(text))))

    return F.aggregate(tokens, state(F.lit(0), F.lit("")), step, lambda s: s["text"])


def statement_body(stmt: Column) -> Column:
    """The statement from its DML or DDL keyword on, with blanked literals.

    A leading WITH list is skipped, and what follows it is given without the contents of
    parentheses; so is the head of an anonymous code block.
    """
    blanked = blank_literals(stmt)
    return (F.when(stmt.rlike(r"(?i)^with\b"), F.regexp_replace(outer_text(blanked), WITH_LIST, ""))
            .when(stmt.rlike(r"(?i)^do\b"), F.regexp_replace(blanked, BLOCK_HEAD, ""))
            .otherwise(blanked))


def leading_verb(body: Column) -> Column:
    """The DML or DDL keyword that a statement body starts with, as written, or NULL."""
    word = F.regexp_extract(body, r"^([A-Za-z]+)", 1)
    return F.when(F.lower(word).isin(*VERBS), word)


def statement_target(verb: Column, body: Column) -> Column:
    """The first table name the verb acts on (after INTO, TABLE, FROM for DELETE, or UPDATE itself).

    ``body`` comes from ``statement_body``.
    """
    v = F.lower(verb)
    into = F.regexp_extract(body, rf"(?is)^\w+\s.*?\binto\s++{NAME}", 1)
    table = F.regexp_extract(body, rf"(?is)^\w+\s.*?\btable\s++(?:if\s++(?:not\s++)?exists\s++)?{NAME}", 1)
    trunc = F.regexp_extract(body, rf"(?is)^truncate\s++(?:table\s++)?(?:only\s++)?{NAME}", 1)
    delete = F.regexp_extract(body, rf"(?is)^delete\s++from\s++(?:only\s++)?{NAME}", 1)
    update = F.regexp_extract(body, rf"(?is)^update\s++(?:only\s++)?{NAME}", 1)
    name = (F.when(v.isin("insert", "merge", "select"), into)
            .when(v == "truncate", trunc)
            .when(v.isin("create", "drop", "alter"), table)
            .when(v == "delete", delete)
            .when(v == "update", update))
    return F.when(name != "", name)


def lineage_sources(blanked: Column) -> Column:
    """Distinct schema-qualified names after FROM or JOIN (DELETE FROM excluded)."""
    text = F.regexp_replace(blanked, r"(?i)\bdelete\s++from\b", "delete ")
    return F.array_distinct(F.regexp_extract_all(text, F.lit(rf"(?i)\b(?:from|join)\s++{_ONLY}{QUALIFIED}"), 1))


def lineage_targets(blanked: Column) -> Column:
    """Distinct names after INSERT INTO, UPDATE or CREATE TABLE (ON UPDATE excluded)."""
    text = F.regexp_replace(blanked, r"(?i)\bon\s++update\b", "on ")
    pattern = (rf"(?i)\b(?:insert\s++into|update(?!\s++(?:set|of|nowait|skip)\b)|create\s++table"
               rf"(?:\s++if\s++not\s++exists)?)\s++{_ONLY}{NAME}")
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))


def clause_fault(blanked: Column) -> Column:
    """What a comma or a FROM means that patterns would misread, or an empty text.

    One pass over brackets and clause words keeps a letter for each open bracket: ``c`` for
    the arguments of a function that takes FROM, ``f`` after a FROM, ``o`` otherwise.
    """
    state = lambda stack, fault: F.struct(stack.alias("stack"), fault.alias("fault"))

    def step(s: Column, x: Column) -> Column:
        stack, fault, word = s["stack"], s["fault"], F.lower(x)
        top = F.substring(stack, 1, 1)
        rest = F.substring(stack, 2, 1 << 30)
        return (F.when((fault != "") | word.startswith("distinct"), s)
                .when(word.isin(")", "]"), state(F.when(F.length(stack) > 1, rest).otherwise(stack), fault))
                .when(word.endswith("(") | (word == "["), state(F.concat(F.when(word.isin("(", "["), F.lit("o")).otherwise(F.lit("c")), stack), fault))
                .when(word.startswith("from") & (top == "c"), state(stack, F.when(
                    word.contains("."), F.lit("qualified name after FROM inside a function")).otherwise(fault)))
                .when(word.startswith("from"), state(F.concat(F.lit("f"), rest), fault))
                .when(word.startswith(","), state(stack, F.when(
                    top == "f", F.lit("comma-separated tables after FROM")).otherwise(fault)))
                .otherwise(state(F.concat(F.when(top == "c", F.lit("c")).otherwise(F.lit("o")), rest), fault)))

    found = F.regexp_extract_all(blanked, F.lit(_CLAUSES), 0)
    return F.aggregate(found, state(F.lit("o"), F.lit("")), step, lambda s: s["fault"])


def reject_reason(stmt: Column, blanked: Column | None = None) -> Column:
    """Why a statement's lineage cannot be mined reliably, or NULL.

    ``blanked`` may pass the statement with literals already blanked.
    """
    b = blank_literals(stmt) if blanked is None else blanked
    quoted_name = r'(?i)\b(?:from|join|into|update|table)\s++(?:only\s++)?+"'
    long_name = rf"(?i)\b(?:from|join|into|update|table)\s++{_ONLY}{_ID}\.{_ID}\.{_ID}"
    distinct_from = rf"(?is)\bis\s++(?:not\s++)?distinct\s++from\s++{QUALIFIED}"
    fault = F.when(b.rlike(r"(?is)\bfrom\b.*,|\b(?:extract|substring|trim)\s*+\("), clause_fault(b)).otherwise(F.lit(""))
    return (F.when(b.contains("$$"), F.lit("dollar quoting"))
            .when(b.contains("*/"), F.lit("nested comment"))
            .when(b.contains('"') & b.rlike(quoted_name), F.lit("quoted table name"))
            .when(b.rlike(long_name), F.lit("table name of three parts"))
            .when(b.rlike(distinct_from), F.lit("qualified name after IS DISTINCT FROM"))
            .otherwise(F.nullif(fault, F.lit(""))))
