"""Find credentials in texts, and weak candidates whose complementary parts are near.

Some strings are credentials by their form: assigned passwords and tokens, access
identifiers, long hexadecimal keys.  Others, a bare 40-character key or a service
address, mean nothing alone and are reported only as parts of one credential: a bare
key needs an access identifier within SCOPE characters, an address needs both an
identifier and a secret there.  The parts are linked by an interval join: each part is
placed in every stretch of its text that it covers, and a candidate meets the parts of
all stretches within its reach.

Everything is built from column functions.  Only texts that hold a weak candidate
and an access identifier take part in the join, once for each distinct text.

Defined results: a null text counts as an empty one and has no spans; rows with equal
or null ids are handled apart; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from gridlake.session import cut_lineage

ASSIGN_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN_VALUE = "[A-Za-z0-9+/_.=-]"
LEAST_VALUE = 12  # characters of an assigned value
# Kinds that are credentials alone, in the order in which spans at one place are listed.
STRONG = {"assign": f"{ASSIGN_NAME}({ASSIGN_VALUE}+)", "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
# Kinds that need complementary parts near them.
WEAK = {
    "bare_key": r"(?<![A-Za-z0-9/+=])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
    "endpoint": r"https?://[^\s\"'<>]{4,}",
}
KINDS = [*STRONG, *WEAK]
SCOPE = 400  # characters between parts of one credential
MASK = "[secret]"
CHUNK = 512  # matches whose places are summed up together
SHARES = 16  # tasks over which copies of one text with linked parts are dealt

SPAN = "struct<start:int,kind:int,end:int>"


def _running(part: Column) -> Column:
    """Running totals of a short array of numbers."""
    empty = F.array().cast("array<int>")
    return F.aggregate(part, empty, lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)))


def _with_ends(docs: DataFrame, lengths: Column) -> DataFrame:
    """Add _e, the running totals of an array, summed in chunks so that long arrays stay cheap."""
    chunks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("_l") - 1) / CHUNK).cast("int")), lambda i: F.slice("_l", i * CHUNK + 1, CHUNK)
    )
    last = F.transform("_i", lambda part: F.element_at(part, -1))
    docs = docs.withColumn("_l", lengths).withColumn("_i", F.when(F.size("_l") > 0, F.transform(chunks, _running)))
    docs = docs.withColumn("_t", _running(last))
    whole = F.zip_with("_i", "_t", lambda part, end: F.transform(part, lambda x: x + end - F.element_at(part, -1)))
    return docs.withColumn("_e", F.flatten(whole)).drop("_l", "_i", "_t")


def _with_spans(docs: DataFrame, text: str, kind: str, pattern: str) -> DataFrame:
    """Add the column ``kind``: the spans of all matches, null where there are none."""
    regex = F.lit(pattern)
    found = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    kept = F.transform(F.regexp_extract_all(text, regex, F.lit(1)), lambda v: F.length(v) >= LEAST_VALUE) if kind == "assign" else None
    hit = F.col(text).contains("AKIA") if kind == "access" else F.col(text).contains("://") if kind == "endpoint" else F.col(text).rlike(pattern)
    parts = F.struct(found.alias("found"), gaps.alias("gaps"), *([kept.alias("kept")] if kind == "assign" else []))
    docs = docs.withColumn("_m", F.when(hit, parts))
    steps = F.flatten(F.zip_with(F.col("_m.gaps"), F.col("_m.found"), lambda g, m: F.array(g, F.coalesce(m, F.lit(0)))))
    docs = _with_ends(docs, F.when(F.size("_m.found") > 0, steps))
    # Totals alternate: where a gap ends its match starts, and the next total is the match's end.
    spans = F.transform(
        F.col("_m.found"),
        lambda _, i: F.struct(
            F.get("_e", 2 * i).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), F.get("_e", 2 * i + 1).alias("end")
        ),
    )
    if kind == "assign":
        spans = F.filter(spans, lambda _, i: F.get("_m.kept", i))
    return docs.withColumn(kind, F.when(F.col("_e").isNotNull(), spans)).drop("_m", "_e")


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Of each text (key), the weak spans that have their complementary parts within ``scope``."""

    def stretches(reach: int) -> Column:
        ends = F.floor((F.col("span.start") - reach) / scope), F.floor((F.col("span.end") + reach) / scope)
        return F.explode(F.sequence(*ends)).alias("stretch")

    # Pairs that meet in several stretches are merged by the grouping.
    weak = parts.where(F.col("span.kind") >= len(STRONG)).select("key", "span", stretches(scope))
    others = parts.select("key", F.col("span").alias("other"), stretches(0))
    near = (F.col("other.start") < F.col("span.end") + scope) & (F.col("other.end") > F.col("span.start") - scope)
    access, endpoint = KINDS.index("access"), KINDS.index("endpoint")
    secret = F.col("other.kind").isin(KINDS.index("assign"), KINDS.index("hex"), KINDS.index("bare_key"))
    return (
        weak.join(others, ["key", "stretch"])
        .where(near & (F.col("other.kind") != F.col("span.kind")))
        .groupBy("key", "span")
        .agg(F.max(F.col("other.kind") == access).alias("with_access"), F.max(secret).alias("with_secret"))
        .where(F.col("with_access") & (F.col("with_secret") | (F.col("span.kind") != endpoint)))
        .groupBy("key")
        .agg(F.collect_list("span").alias("linked"))
    )


def _share(docs: DataFrame, text: str) -> Column:
    """Where a copy of a text meets its links; copies without an access identifier have none and go anywhere."""
    others = [f"`{f.name}`" for f in docs.schema if f.name != text and isinstance(f.dataType, (IntegralType, StringType))]
    mixed = F.xxhash64(F.lit(0), *others)
    return F.when(F.col(text).contains("AKIA"), F.pmod(mixed, F.lit(SHARES))).otherwise(mixed)


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Add the array columns base_spans and linked_spans to the documents.

    A span has start and end in code points, end exclusive, and its kind as an index
    into KINDS; base_spans are ordered by start, then kind.
    """
    work = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    names = {kind: f"_{kind}" for kind in KINDS}
    for kind, pattern in STRONG.items():
        work = _with_spans(work, "_text", kind, pattern).withColumnRenamed(kind, names[kind])
    none = F.array().cast(f"array<{SPAN}>")
    # Weak candidates count only beside an access identifier, so other texts need no search.
    work = work.withColumn("_weak_text", F.when(F.col(names["access"]).isNotNull(), F.col("_text")))
    for kind, pattern in WEAK.items():
        work = _with_spans(work, "_weak_text", kind, pattern).withColumnRenamed(kind, names[kind])
    base = F.array_sort(F.concat(*(F.coalesce(F.col(names[k]), none) for k in STRONG)))
    weak = F.concat(*(F.coalesce(F.col(names[k]), none) for k in WEAK))
    work = work.withColumn("base_spans", base).withColumn("_weak", weak)
    work = work.withColumn("_key", F.sha2("_text", 256)).drop(*names.values(), "_weak_text", "_text")
    # A filter on the spans would be pushed below them and search every text again, so empty rows go afterwards.
    parts = F.when(F.size("_weak") > 0, F.concat("base_spans", "_weak"))
    candidates = work.select(F.col("_key").alias("key"), F.explode_outer(parts).alias("span")).where("span is not null")
    linked = _linked(cut_lineage(candidates.distinct()), scope).withColumnRenamed("key", "_key")
    linked = linked.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return (
        work.drop("_weak")
        .withColumn("_share", _share(docs, text_col))
        .join(linked, ["_key", "_share"], "left")
        .withColumn("linked_spans", F.coalesce("linked", none))
        .drop("_key", "_share", "linked")
    )


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then kind, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Replace every credential in the texts, and every linked part and its copies, by MASK."""
    columns = docs.columns
    found = find_secrets(docs, text_col, scope)
    text = F.col(text_col)
    masked = F.regexp_replace(text, f"({ASSIGN_NAME}){ASSIGN_VALUE}{{{LEAST_VALUE},}}", f"$1{MASK}")
    for kind in ("access", "hex"):
        masked = F.regexp_replace(masked, STRONG[kind], MASK)

    def part(s: Column) -> Column:
        return F.substring(text, s["start"] + 1, s["end"] - s["start"])

    def hidden(s: Column) -> Column:
        # The name that a value is assigned to stays.
        value = s["end"] - F.length(F.regexp_extract(part(s), STRONG["assign"], 1))
        return F.struct(F.when(s["kind"] == KINDS.index("assign"), value).otherwise(s["start"]).alias("start"), s["end"].alias("end"))

    # Linked parts can hold or overlap other credentials, so all are masked by their places at once.
    placed = F.aggregate(
        F.array_sort(F.transform(F.concat("base_spans", "linked_spans"), hidden)),
        F.struct(F.lit("").alias("done"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            F.when(s["start"] < a["upto"], a["done"])
            .otherwise(F.concat(a["done"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit(MASK))).alias("done"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
        lambda a: F.concat(a["done"], F.substring(text, a["upto"] + 1, F.length(text))),
    )
    parts = F.array_distinct(F.transform("linked_spans", part))
    linked = F.aggregate(parts, placed, lambda done, part: F.replace(done, part, F.lit(MASK)))
    new = F.when(F.size("linked_spans") > 0, linked).when(F.size("base_spans") > 0, masked).otherwise(text)
    return found.withColumn(text_col, new).select(*columns)
