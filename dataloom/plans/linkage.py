"""Record linkage: which registered project and sub-project does a permit belong to?

Three stages, each a DataFrame-to-DataFrame function:

1. ``fill_by_priority`` -- ranked code sources keyed by licence fill the
   automatic code pair.  Steps run in order and later steps see earlier
   results, so all candidate pairs of one licence (at most one per step) are
   gathered into a short array sorted by step and folded with ``aggregate``:
   one shuffle of the sources, one join with the permits.  Two distinct
   candidates in a step that applies to a permit fail the job.
2. ``append_manual_matches`` -- hand-matched rows become extra permit rows.
3. ``match_by_name`` -- registry rules on names, addresses and the planning
   permit fill the forced code pair where it is empty.  Every rule is an exact
   equi-match on a derived key, so all rules are answered by one join of
   (rule, key) probes against one lookup table of (rule, key, smallest code).
   Probes are built per distinct "match signature" (the five columns the rules
   read) and joined back, so repeated permits are matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions.text import code_prefix, strip_nonword
from dataloom.operators.graph import connected_components
from dataloom.plans.documents import run_document_fields
from dataloom.session import materialize
from dataloom.sources.store import replace_table, store_root
from dataloom.sources.tables import read_table

PERMIT_COLUMNS = ["licence", "prj_name", "sub_prj_name", "address", "planning_permit", "date_of_issue",
                  "contract_price", "prj_code_auto", "sub_prj_code_auto", "prj_code_force", "sub_prj_code_force"]
MATCH_COLUMNS = ["licence", "prj_name", "sub_prj_name", "address", "planning_permit", "prj_code_auto",
                 "sub_prj_code_auto", "prj_code_force", "sub_prj_code_force"]
# steps whose pair is written even when the sub-project code is already set
ALWAYS_STEPS = (1, 2, 9)
MANUAL_STEP = 10
SIGNATURE = ["prj_name", "address", "planning_permit", "sub_prj_name", "prj_code_auto"]


class ConflictingMatchError(RuntimeError):
    """Raised (by Spark) when a step finds two different code pairs for one permit."""


def priority_candidates(sources: DataFrame) -> DataFrame:
    """(licence, step, prj, sub) candidates of steps 1-9, read in one pass over the sources.

    Source 1 codes count only when the code occurs in exactly one distinct
    source-1 row; identical source rows count once everywhere, which the
    distinct-pair counts of ``priority_codes`` take care of.
    """
    no, code = F.col("source_no"), F.col("code")
    fs = code.contains("FS")
    step = (F.when((no == 1) & code.isNotNull(), F.when(fs, 2).otherwise(1))
            .when((no == 2) & code.isNotNull(), F.when(fs, 4).otherwise(3))
            .when(no == 3, 5).when(no == 4, 6).when(no == 5, 7)
            .when((no == 6) & F.col("prj_code").isNotNull(), 8)
            .when((no == 9) & F.col("sub_prj_code").isNotNull(), 9))
    from_code = no.isin(1, 2)
    cands = sources.select(
        "licence", "code", step.alias("step"),
        F.when(from_code, code_prefix(code)).otherwise(F.col("prj_code")).alias("prj"),
        F.when(from_code, code).otherwise(F.col("sub_prj_code")).alias("sub")).where(F.col("step").isNotNull())
    whole_row = F.struct(*[F.col(c) for c in sources.columns])
    unique_codes = (sources.where((no == 1) & code.isNotNull()).groupBy("code")
                    .agg(F.count_distinct(whole_row).alias("rows")).where(F.col("rows") == 1).select("code"))
    first_source = cands.where(F.col("step") <= 2).join(unique_codes, "code", "left_semi")
    return first_source.unionByName(cands.where(F.col("step") > 2)).drop("code")


def priority_codes(sources: DataFrame) -> DataFrame:
    """Per licence: the folded (prj, sub, rule) and the first conflicting step, if any."""
    pair = F.struct("prj", "sub")
    per_step = priority_candidates(sources).groupBy("licence", "step").agg(
        F.count_distinct(pair).alias("n"), F.min(pair).alias("pair"))
    steps = per_step.groupBy("licence").agg(
        F.sort_array(F.collect_list(F.struct("step", "n", "pair"))).alias("steps"))
    start = F.struct(F.lit(None).cast("string").alias("prj"), F.lit(None).cast("string").alias("sub"),
                     F.lit(None).cast("int").alias("rule"), F.lit(None).cast("int").alias("conflict"))

    def merge(acc, x):
        applies = x["step"].isin(*ALWAYS_STEPS) | acc["sub"].isNull()
        keep_conflict = F.coalesce(acc["conflict"], F.when(applies & (x["n"] > 1), x["step"]))
        taken = F.struct(x["pair"]["prj"].alias("prj"), x["pair"]["sub"].alias("sub"),
                         x["step"].cast("int").alias("rule"), keep_conflict.alias("conflict"))
        kept = F.struct(acc["prj"].alias("prj"), acc["sub"].alias("sub"), acc["rule"].alias("rule"),
                        keep_conflict.alias("conflict"))
        return F.when(applies & (x["n"] == 1), taken).otherwise(kept)

    folded = F.aggregate("steps", start, merge)
    return steps.select("licence", folded["prj"].alias("prj"), folded["sub"].alias("sub"),
                        folded["rule"].alias("rule"), folded["conflict"].alias("conflict"))


def _no_conflict() -> Column:
    """A filter that fails the job on a conflict, whatever columns are read."""
    message = F.concat(F.lit("conflicting code matches for licence "), F.col("licence"),
                       F.lit(" at step "), F.col("conflict").cast("string"))
    return F.when(F.col("conflict").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))


def fill_by_priority(permits: DataFrame, sources: DataFrame, with_rule: bool = False) -> DataFrame:
    """Fill the automatic code pair of every permit row from the ranked sources."""
    codes = priority_codes(sources)
    joined = permits.join(codes, "licence", "left").where(_no_conflict())
    cols = [F.col(c) for c in PERMIT_COLUMNS]
    cols[PERMIT_COLUMNS.index("prj_code_auto")] = F.col("prj").alias("prj_code_auto")
    cols[PERMIT_COLUMNS.index("sub_prj_code_auto")] = F.col("sub").alias("sub_prj_code_auto")
    if with_rule:
        cols.append(F.col("rule").alias("auto_rule"))
    return joined.select(*cols)


def append_manual_matches(filled: DataFrame, permits: DataFrame, sources: DataFrame) -> DataFrame:
    """Add one permit row per hand-matched source row (per distinct issue date and price of its licence)."""
    manual = sources.where(F.col("source_no") == MANUAL_STEP).select("licence", "code", "sub_prj_name", "address")
    issued = permits.select("licence", "date_of_issue", "contract_price").distinct()
    rows = manual.join(issued, "licence", "left").select(
        "licence", F.lit(None).cast("string").alias("prj_name"), "sub_prj_name", "address",
        F.lit(None).cast("string").alias("planning_permit"), "date_of_issue", "contract_price",
        F.substring("code", 1, 24).alias("prj_code_auto"), F.col("code").alias("sub_prj_code_auto"),
        F.lit(None).cast("string").alias("prj_code_force"), F.lit(None).cast("string").alias("sub_prj_code_force"),
        F.lit(MANUAL_STEP).alias("auto_rule"))
    return filled.unionByName(rows)


# rules that compare names with punctuation removed; an empty cleaned name matches nothing
NORMALISED_RULES = (16, 17, 18)


def _probe(rule: int, cond: Column, k1: Column, k2: Column | None = None) -> Column:
    key2 = F.lit("") if k2 is None else k2
    ok = cond & k1.isNotNull() & key2.isNotNull()
    if rule in NORMALISED_RULES:
        ok = ok & (k1 != "")
    return F.when(ok, F.struct(F.lit(rule).alias("rule"), k1.alias("k1"), key2.alias("k2")))


def name_rule_probes(sigs: DataFrame) -> DataFrame:
    """(signature, rule, k1, k2) for every rule whose guard holds for a signature."""
    name, sub, addr = F.col("prj_name"), F.col("sub_prj_name"), F.col("address")
    nsub = strip_nonword(sub)
    probes = F.array(
        _probe(12, F.length(name) > 3, name),
        _probe(13, F.length(name) <= 3, name, addr),
        _probe(14, F.lit(True), F.col("planning_permit")),
        _probe(15, F.lit(True), sub, F.col("prj_code_auto")),
        _probe(16, F.lit(True), nsub, F.col("prj_code_auto")),
        _probe(17, F.length(sub) > 10, nsub),
        _probe(18, F.length(sub) <= 10, nsub, addr))
    return (sigs.select(*SIGNATURE, F.explode(probes).alias("p")).where(F.col("p").isNotNull())
            .select(*SIGNATURE, "p.rule", "p.k1", "p.k2"))


def name_rule_lookup(registry: DataFrame) -> DataFrame:
    """(rule, k1, k2) -> smallest registry code answering that key; the registry is read once."""
    nsub = strip_nonword("sub_prj_name")
    prj, sub = F.col("prj_code"), F.col("sub_prj_code")

    def key(rule: int, code: Column, k1: Column, k2: Column | None = None) -> Column:
        return F.struct(F.lit(rule).alias("rule"), k1.alias("k1"), (F.lit("") if k2 is None else k2).alias("k2"), code.alias("code"))

    keys = F.array(
        key(12, prj, F.col("prj_name")),
        key(13, prj, F.col("prj_name"), F.col("address")),
        key(14, prj, F.col("planning_permit")),
        key(15, sub, F.col("sub_prj_name"), prj),
        key(16, sub, nsub, prj),
        key(17, sub, nsub),
        key(18, sub, nsub, F.col("address")))
    out = registry.select(F.explode(keys).alias("key")).select("key.*")
    nonempty = ~F.col("rule").isin(*NORMALISED_RULES) | (F.col("k1") != "")
    out = out.where(F.col("k1").isNotNull() & nonempty & F.col("k2").isNotNull() & F.col("code").isNotNull())
    return out.groupBy("rule", "k1", "k2").agg(F.min("code").alias("code"))


def match_by_name(permits: DataFrame, registry: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Fill empty forced codes from the registry by the ranked name rules; adds prj_rule and sub_rule."""
    sigs = permits.select(*SIGNATURE).distinct()
    hits = name_rule_probes(sigs).join(name_rule_lookup(registry), ["rule", "k1", "k2"])
    best = hits.groupBy(*SIGNATURE).agg(
        F.min(F.when(F.col("rule") <= 14, F.struct("rule", "code"))).alias("prj"),
        F.min(F.when(F.col("rule") >= 15, F.struct("rule", "code"))).alias("sub"))
    best = best.select(*[F.col(c).alias("_sig_" + c) for c in SIGNATURE], "prj", "sub")
    cond = [F.col(c).eqNullSafe(F.col("_sig_" + c)) for c in SIGNATURE]
    joined = permits.join(best, cond, "left")
    prj_set = F.col("prj_code_force").isNull() & F.col("prj").isNotNull()
    sub_set = F.col("sub_prj_code_force").isNull() & F.col("sub").isNotNull()
    out = []
    for c in (extra or PERMIT_COLUMNS):
        if c == "prj_code_force":
            out.append(F.coalesce(F.col(c), F.col("prj.code")).alias(c))
        elif c == "sub_prj_code_force":
            out.append(F.coalesce(F.col(c), F.col("sub.code")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, F.when(prj_set, F.col("prj.rule")).alias("prj_rule"),
                         F.when(sub_set, F.col("sub.rule")).alias("sub_rule"))


def link_records(permits: DataFrame, sources: DataFrame, registry: DataFrame) -> DataFrame:
    """The whole cascade: priority fill, appended manual rows, then registry name rules."""
    filled = fill_by_priority(permits, sources, with_rule=True)
    # the name rules read the filled rows twice (distinct signatures, then the join back):
    # checkpoint them once to the shared checkpoint folder instead of filling twice
    allrows = materialize(append_manual_matches(filled, permits, sources), "linked-filled")
    return match_by_name(allrows, registry, PERMIT_COLUMNS + ["auto_rule"])


def unlinked_permits(linked: DataFrame) -> DataFrame:
    """Licences still without any project code, with one representative row and a row count."""
    open_rows = linked.where(F.col("prj_code_auto").isNull() & F.col("prj_code_force").isNull())
    first = F.min(F.struct(*[x for c in ("prj_name", "sub_prj_name", "address")
                             for x in (F.col(c).isNull().alias(c + "_null"), F.col(c))]))
    return (open_rows.groupBy("licence").agg(first.alias("r"), F.count(F.lit(1)).alias("rows"))
            .select("licence", "r.prj_name", "r.sub_prj_name", "r.address", "rows"))


def link_rule_counts(linked: DataFrame) -> DataFrame:
    """How many rows each linkage rule filled, per filled column."""
    longf = linked.select(F.explode(F.array(
        F.struct(F.lit("auto").alias("column"), F.col("auto_rule").cast("int").alias("rule")),
        F.struct(F.lit("prj_force").alias("column"), F.col("prj_rule").cast("int").alias("rule")),
        F.struct(F.lit("sub_force").alias("column"), F.col("sub_rule").cast("int").alias("rule")))).alias("x"))
    return (longf.where(F.col("x.rule").isNotNull())
            .groupBy("x.column", "x.rule").agg(F.count(F.lit(1)).alias("permits")))


def permit_code_conflicts(permits: DataFrame, sources: DataFrame) -> DataFrame:
    """The source conflicts that stop ``fill_by_priority``: for each licence of the permits, its first
    step that applies and finds two or more distinct code pairs, with every candidate pair of that step.

    One row per (licence, step, prj_code, sub_prj_code); ``permits`` counts the licence's permit rows.
    Fixing or removing these source rows lets the priority fill run.
    """
    first_conflict = priority_codes(sources).where(F.col("conflict").isNotNull()).select(
        "licence", F.col("conflict").alias("step"))
    counts = permits.groupBy("licence").agg(F.count(F.lit(1)).alias("permits"))
    pairs = priority_candidates(sources).distinct()
    return (first_conflict.join(counts, "licence").join(pairs, ["licence", "step"])
            .select("licence", F.col("step").cast("int").alias("step"), F.col("prj").alias("prj_code"),
                    F.col("sub").alias("sub_prj_code"), "permits"))


def licence_code_groups(sources: DataFrame) -> DataFrame:
    """Groups of licences and sub-project codes that source rows tie together, by any chain of ties."""
    named = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    codes = F.filter(F.array("code", "sub_prj_code"), lambda c: c.isNotNull() & (c != ""))
    ties = sources.where(named("licence")).select("licence", F.explode(codes).alias("code")).distinct()
    ties = materialize(ties.select("*", F.xxhash64(F.lit("licence"), "licence").alias("a"),
                                   F.xxhash64(F.lit("code"), "code").alias("b")), "code-ties")
    roots = connected_components(ties.select("a", "b")).select(F.col("node").alias("a"), "root")
    placed = ties.join(roots, "a", "left").withColumn("root", F.coalesce("root", "a"))
    groups = placed.groupBy("root").agg(F.min("licence").alias("group_id"), F.count_distinct("licence").alias("licences"),
                                        F.count_distinct("code").alias("codes"))
    return (placed.select("licence", "root").distinct().join(groups, "root")
            .select("licence", "group_id", "licences", "codes", ((F.col("licences") > 1) | (F.col("codes") > 1)).alias("mixed")))


def _rare_pairs(names: DataFrame, common: DataFrame) -> DataFrame:
    """Each name's rarest pairs of neighbouring characters, enough that similar names share one.

    An edit changes at most two pairs.  A name of n characters is at most n / 4 edits from a
    similar one, which may be longer, so of its 2 * (n / 4) + 1 rarest pairs one is left.
    """
    pairs = names.select("name", F.explode(_character_pairs()).alias("pair")).join(common, "pair")
    ranked = pairs.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("names", "pair"))).alias("p"))
    most = 2 * F.floor(F.length("name") / 4).cast("int") + 1
    return ranked.select("name", F.explode(F.slice("p", F.lit(1), most)["pair"]).alias("pair"))


def _character_pairs() -> Column:
    """The distinct pairs of neighbouring characters, the name's ends being characters too."""
    ended = F.concat(F.lit("\n"), F.col("name"), F.lit("\n"))
    return F.array_distinct(F.regexp_extract_all(ended, F.lit("(?s)(?=(..))"), 1))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``name, other, distance`` of similar names: at most one edit for each five characters of the longer.

    ``left`` and ``right`` have distinct, non-empty names (``name``).  Names are compared only
    if they share one of their rarest pairs of characters, so words that most names have
    bring nothing together.
    """
    both = left.unionByName(right)
    common = both.select(F.explode(_character_pairs()).alias("pair")).groupBy("pair").agg(F.count("*").alias("names"))
    common = materialize(common, "character-pairs")
    longer = F.greatest(F.length("name"), F.length("other"))
    apart = F.abs(F.length("name") - F.length("other"))
    met = (_rare_pairs(left, common).join(_rare_pairs(right, common).withColumnRenamed("name", "other"), "pair")
           .where(5 * apart <= longer).select("name", "other").distinct())
    return met.withColumn("distance", F.levenshtein("name", "other")).where(5 * F.col("distance") <= longer)


def similar_name_links(linked: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered sub-projects with a nearly equal name for permits that are left without a sub-project code.

    ``linked`` comes from ``link_records``.  Names are compared without punctuation.
    ``same_address``: whether the permit and the sub-project also share an address.
    """
    name = strip_nonword("sub_prj_name").alias("name")
    open_rows = materialize(
        linked.where("sub_prj_code_auto is null and sub_prj_code_force is null")
        .select("licence", "sub_prj_name", "address", name).where("name <> ''").distinct(), "open-permits")
    codes = registry.select("sub_prj_code", "address", name).where("name <> ''").distinct()
    pairs = similar_names(open_rows.select("name").distinct(), codes.select("name").distinct())
    found = (open_rows.select("licence", "sub_prj_name", "name").distinct().join(pairs, "name")
             .join(codes.select(F.col("name").alias("other"), "sub_prj_code").distinct(), "other")
             .groupBy("licence", "sub_prj_name", "sub_prj_code").agg(F.min("distance").alias("distance")))
    found = materialize(found, "similar-names")
    keys = ["licence", "sub_prj_name", "sub_prj_code"]
    near = (found.join(open_rows.select("licence", "sub_prj_name", "address").distinct(), ["licence", "sub_prj_name"])
            .join(codes.select("sub_prj_code", "address").distinct(), ["sub_prj_code", "address"], "left_semi")
            .select(*keys, F.lit(True).alias("near")).distinct())
    return found.join(near, keys, "left").select(*keys, "distance", F.coalesce("near", F.lit(False)).alias("same_address"))


def permit_reconciliation(permits: DataFrame, registry: DataFrame, fields: DataFrame) -> DataFrame:
    """Per planning permit number: how many permits, registered sub-projects and documents have it, and
    whether a permit and a sub-project with it have the same name."""
    def counted(df: DataFrame, number: str, value: str, out: str) -> DataFrame:
        return (df.where(F.col(number) != "").groupBy(F.col(number).alias("permit_no"))
                .agg(F.count_distinct(value).alias(out)))

    name = strip_nonword("sub_prj_name")
    names = lambda df: df.where(F.col("planning_permit") != "").select(
        F.col("planning_permit").alias("permit_no"), name.alias("name")).where("name <> ''").distinct()
    agreeing = names(permits).join(names(registry), ["permit_no", "name"]).select("permit_no", F.lit(True).alias("agree")).distinct()
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    both = (F.col("licences") > 0) & (F.col("sub_projects") > 0)
    return (counted(permits, "planning_permit", "licence", "licences")
            .join(counted(registry, "planning_permit", "sub_prj_code", "sub_projects"), "permit_no", "full")
            .join(counted(fields, "permit_no", "doc_id", "documents"), "permit_no", "full")
            .join(agreeing, "permit_no", "left")
            .select("permit_no", number("licences"), number("sub_projects"), number("documents"),
                    F.when(both, F.coalesce("agree", F.lit(False))).alias("names_agree")))


def _inputs(spark, base_dir):
    return (read_table(spark, base_dir, "permits"), read_table(spark, base_dir, "code_sources"),
            read_table(spark, base_dir, "registry"))


def run_fill_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    permits, sources, _ = _inputs(spark, base_dir)
    return fill_by_priority(permits, sources)


def run_match_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    permits, _, registry = _inputs(spark, base_dir)
    return match_by_name(permits, registry, MATCH_COLUMNS).drop("prj_rule", "sub_rule")


def run_link_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link all permits and store the result as a new version of the linked-permits table."""
    linked = link_records(*_inputs(spark, base_dir))
    return replace_table(linked, store_root(spark, "linked_permits"))


def run_permit_code_conflicts(spark, base_dir):
    permits, sources, _ = _inputs(spark, base_dir)
    return permit_code_conflicts(permits, sources)


def run_unlinked_permits(spark, base_dir):
    return unlinked_permits(link_records(*_inputs(spark, base_dir)))


def run_link_rule_counts(spark, base_dir):
    return link_rule_counts(link_records(*_inputs(spark, base_dir)))


def run_licence_code_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return licence_code_groups(read_table(spark, base_dir, "code_sources"))


def run_permit_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    permits, _, registry = _inputs(spark, base_dir)
    return permit_reconciliation(permits, registry, run_document_fields(spark, base_dir))


def run_similar_name_links(spark: SparkSession, base_dir: str) -> DataFrame:
    permits, sources, registry = _inputs(spark, base_dir)
    return similar_name_links(link_records(permits, sources, registry), registry)
