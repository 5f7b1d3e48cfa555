"""Secret scans: known key formats, and strings whose characters are too random for text.

All of it is column expressions. Known formats are assignments to names such as ``password`` or ``token``,
access key ids, and long hexadecimal strings. Beside them, every long run of one character class is a
candidate. A window slides over it, the counts of the characters in the window change by the one that
enters and the one that leaves, and the run is a secret if the Shannon entropy of some window reaches the
limit of its class. Candidates on the allow-list, and those that a known format already covers, are left out.

A null or empty text has no secrets. Spans count code points, end exclusive. Repeated rows get equal
results; a text of which one format finds nothing still gets the spans of the others.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scentlab.llm.texts import read_table
from scentlab.session import materialize

# Kind, pattern, and the group whose length counts with its least length. Kinds are in the order of the report.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = (
    ("assign", ASSIGNMENT, 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)

# Character classes of candidates: pattern of a run, and the entropy in bits that a window must reach.
WINDOW = 20
CLASSES = (
    (r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}(?![0-9A-Za-z])", 3.1),
    (
        r"(?<![0-9A-Za-z+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])[0-9A-Za-z+/_-]{20,}(?![0-9A-Za-z+/_-])",
        3.9,
    ),
    # Letters of one case with digits, more than hexadecimal ones.
    (r"(?<![0-9A-Za-z])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{20,}(?![0-9A-Za-z])", 3.55),
    (r"(?<![0-9A-Za-z])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{20,}(?![0-9A-Za-z])", 3.55),
    # Letters only: compound words reach 3.6.
    (r"(?<![0-9A-Za-z])[A-Za-z]{20,}(?![0-9A-Za-z])", 3.75),
)
# Strings that look random but are no secrets: alphabets written out, placeholders, and UUID-like groups.
ALLOWED = (
    r"(?i)abcdefghij|0123456789abcdef|1234567890123",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
)

MATCHES = "array<struct<rank:int,gap:int,found:string,value:int>>"
ENTROPY = len(FORMATS)  # rank of entropy spans, after those of the formats


def matches(text: Column, rank: int, pattern: str, group: int) -> Column:
    """The leftmost matches, without overlaps: array of (rank, gap before the match, match, length of its group)."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length)
    rows = F.transform(
        F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("found"), values.alias("value")), F.lit(1), F.size(found)),
        lambda x: F.struct(F.lit(rank).alias("rank"), x["gap"].alias("gap"), x["found"].alias("found"), x["value"].alias("value")),
    )
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast(MATCHES))


def highest_entropy(run: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters of the column ``run``.

    One pass: a character that enters or leaves the window changes its own count by one, and only that count's part
    of the sum over n * log2(n) changes. Each step looks at one window of characters, wherever in the run it is.
    """
    part = lambda n: n * math.log2(n) if n else 0.0
    changes = ", ".join(f"{part(n + 1) - part(n)}D" for n in range(window))
    # How often the character at a position occurs among ``window`` - 1 others, those before or after it.
    others = lambda at, first: f"size(filter(slice(codes, {first}, {window - 1}), c -> c = codes[{at} - 1]))"
    change = lambda n: f"array({changes})[{n}]"
    return F.expr(f"""
        transform(array(concat(array_repeat(0, {window - 1}), transform(split({run}, ''), c -> ascii(c)))), codes ->
          aggregate(
            sequence({window}, char_length({run}) + {window - 1}),
            struct(0D AS total, 0D AS best),
            (state, i) -> transform(
              array(state.total + {change(others("i", f"i - {window - 1}"))}),
              total -> struct(
                total - IF(i < {2 * window - 1}, 0D, {change(others(f"(i - {window - 1})", f"i - {window - 2}"))}) AS total,
                IF(i < {2 * window - 1}, 0D, greatest(state.best, {math.log2(window)}D - total / {window})) AS best)
            )[0],
            state -> state.best
          ))[0]""")


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id and spans, an array of (start, rank, kind, end) by start and then kind."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    formats = [matches(text, rank, pattern, group) for rank, (_, pattern, group, _) in enumerate(FORMATS)]
    candidates = [matches(text, ENTROPY + i, pattern, 0) for i, (pattern, _) in enumerate(CLASSES)]
    # Few texts have a run that is long enough for any class; only those are searched for each.
    random_runs = F.when(text.rlike(f"[0-9A-Za-z+/_-]{{{WINDOW}}}"), F.concat(*candidates)).otherwise(F.array().cast(MATCHES))
    rows = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.concat(*formats, random_runs).alias("m"))
    rows = materialize(rows, "secret-matches")

    found = rows.select("row", F.posexplode("m").alias("at", "m")).select("row", "at", "m.*")
    before = Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("found")
    found = found.withColumn("start", F.sum(F.col("gap") + length).over(before) - length).withColumn("end", F.col("start") + length)

    long_enough = [(F.col("rank") == rank) & (F.col("value") >= least) for rank, (_, _, _, least) in enumerate(FORMATS)]
    allowed = [F.col("found").rlike(pattern) for pattern in ALLOWED]
    random = [
        F.when(F.col("rank") == ENTROPY + i, highest_entropy("found") >= bits).otherwise(False)
        for i, (_, bits) in enumerate(CLASSES)
    ]
    is_known = reduce(or_, long_enough)
    found = found.filter(is_known | ((F.col("rank") >= ENTROPY) & ~reduce(or_, allowed) & reduce(or_, random)))

    # Entropy spans that touch a span of a known format say nothing new.
    known = F.col("rank") < ENTROPY
    by_start = Window.partitionBy("row").orderBy("start")
    reached = F.max(F.when(known, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    coming = F.min(F.when(known, F.col("start"))).over(by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    found = found.withColumns({"reached": reached, "coming": coming})
    found = found.filter(known | ~F.coalesce((F.col("reached") > F.col("start")) | (F.col("coming") < F.col("end")), F.lit(False)))

    kind = F.element_at(F.array(*[F.lit(k) for k, *_ in FORMATS], F.lit("entropy")), F.least(F.col("rank"), F.lit(ENTROPY)) + 1)
    span = F.struct("start", F.least(F.col("rank"), F.lit(ENTROPY)).alias("rank"), kind.alias("kind"), "end")
    spans = found.groupBy("row").agg(F.array_sort(F.array_distinct(F.collect_list(span))).alias("spans"))
    return rows.select("id", "row").join(spans, "row", "left").select(
        F.col("id").alias(id_column), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: numbers by known format, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["rank"] < ENTROPY)
    number = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *[number(rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(FORMATS)],
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
