"""From nested archived competitions to the flat participants table, plus row checks.

``flatten_participants`` unnests ``resultat[]`` and ``tabell[]`` with two
``posexplode`` calls (no shuffle: every competition is expanded where it is
read). Missing text becomes ``''``; missing numbers stay NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlab.functions.durations import DUCKDB_TIME_TO_SECONDS as _DUCK_T
from scentlab.functions.durations import is_valid_time, time_to_seconds
from scentlab.functions.text import empty_if_null, is_blank
from scentlab.schemas import PARTICIPANT_COLUMNS
from scentlab.session import materialize, remove_materialized

# Archive column -> fact-table column for competition metadata.
META_COLUMNS = [
    ("klass", "comp_class"),
    ("datum", "comp_date"),
    ("plats", "location"),
    ("typ", "comp_type"),
    ("arrangor", "organizer"),
    ("anordnare", "coordinator"),
]
TEXT_FIELDS = ["handler", "dog_call_name", "dog_full_name", "dog_breed"]
NUMBER_FIELDS = ["start_number", "placement", "points", "faults"]


def number_snapshots(snapshots: DataFrame) -> DataFrame:
    """Give every archived row a ``comp_seq``: distinct per row, no shuffle, stable on retry.

    ``monotonically_increasing_id`` encodes the input split and the position in
    it, both deterministic for a Parquet scan.
    """
    return snapshots.withColumn("comp_seq", F.monotonically_increasing_id())


def flatten_participants(snapshots: DataFrame, time_as_seconds: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``resultat[].tabell[]`` (empty or NULL arrays give no rows).

    With ``time_as_seconds`` the raw time string is replaced by ``time_s``. Columns of the
    competition named in ``keep`` are repeated on each of its rows.
    """
    numbered = snapshots if "comp_seq" in snapshots.columns else number_snapshots(snapshots)
    sections = numbered.select(
        "batch_id", "comp_seq", *keep, *[F.col(src) for src, _ in META_COLUMNS],
        F.posexplode("resultat").alias("section_idx", "sec"),
    )
    rows = sections.select(
        "*",
        F.posexplode(F.col("sec.tabell")).alias("row_idx", "r"),
    )
    time_col: Column = time_to_seconds(F.col("r.time")).alias("time_s") if time_as_seconds else F.col("r.time").alias("time")
    return rows.select(
        "batch_id",
        F.col("comp_seq").cast("long").alias("comp_seq"),
        F.col("section_idx").cast("int").alias("section_idx"),
        F.col("row_idx").cast("int").alias("row_idx"),
        *[empty_if_null(F.col(src)).alias(dst) for src, dst in META_COLUMNS],
        empty_if_null(F.col("sec.sok")).alias("search_type"),
        F.concat_ws(", ", F.col("sec.domare")).alias("judges"),
        *[empty_if_null(F.col(f"r.{c}")).alias(c) for c in TEXT_FIELDS],
        *[F.col(f"r.{c}").alias(c) for c in NUMBER_FIELDS],
        time_col,
        *keep,
    )


def participants_from_snapshots(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The flat participants table (time in seconds), columns in table order, then those named in ``keep``."""
    return flatten_participants(snapshots, time_as_seconds=True, keep=keep).select(*PARTICIPANT_COLUMNS, *keep)


def time_strings(snapshots: DataFrame) -> DataFrame:
    """Every distinct time string in the archive, its count and its value in seconds.

    Counting happens first (partial aggregation per task), so each distinct
    string is converted once.
    """
    times = snapshots.select(F.explode("resultat").alias("sec")).select(F.explode("sec.tabell").alias("r"))
    return (
        times.select(F.col("r.time").alias("time"))
        .filter(F.col("time").isNotNull())
        .groupBy("time")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("time", time_to_seconds(F.col("time")).alias("time_s"), "n")
    )


def collected_urls(snapshots: DataFrame) -> DataFrame:
    """Distinct non-NULL competition URLs over every archived run."""
    return snapshots.select("url").filter(F.col("url").isNotNull()).distinct()


def preview_first_competition(snapshots: DataFrame) -> DataFrame:
    """The first archived competition by (batch_id, url with NULL last) and its section count."""
    return (
        snapshots.orderBy(F.col("batch_id"), F.col("url").asc_nulls_last())
        .limit(1)
        .select("batch_id", "url", "datum", "plats", "typ", "klass",
                F.when(F.col("resultat").isNull(), None).otherwise(F.size("resultat")).cast("int").alias("n_sections"))
    )


# --------------------------------------------------------------------------- checks

SEARCH_TYPES = ["total", "Behållare", "Inomhus", "Utomhus", "Fordon"]
CLASSES = ["NW1", "NW2", "NW3", "ELIT"]
MAX_SEARCH_POINTS = 25


def _reasons(*pairs: tuple[str, Column]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs]),
        lambda x: x.isNotNull(),
    )


def participant_defects(participants: DataFrame) -> DataFrame:
    """Participants with a ``reasons`` array naming the domain rules each row breaks."""
    negative = None
    for c in ["start_number", "placement", "points", "faults", "time_s"]:
        cond = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = cond if negative is None else (negative | cond)
    reasons = _reasons(
        ("blank_dog", is_blank("dog_full_name")),
        ("unknown_search_type", ~F.coalesce(F.col("search_type").isin(SEARCH_TYPES), F.lit(False))),
        ("unknown_class", (F.coalesce(F.col("comp_class"), F.lit("")) != "") & ~F.coalesce(F.col("comp_class").isin(CLASSES), F.lit(False))),
        ("negative_value", negative),
        ("search_points_over_25", (F.col("points") > MAX_SEARCH_POINTS) & (F.coalesce(F.col("search_type"), F.lit("")) != "total")),
    )
    return participants.withColumn("reasons", reasons)


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def snapshot_defects(snapshots: DataFrame) -> DataFrame:
    """Archived competitions with ``reasons``, ``n_sections`` and ``n_rows``."""
    secs = F.coalesce(F.col("resultat"), F.array().cast("array<struct<sok:string,domare:array<string>,tabell:array<struct<placement:int,dog_call_name:string,points:int,faults:int,time:string,start_number:int,handler:string,dog_full_name:string,dog_breed:string>>>>"))
    meta_blank = None
    for c in ["datum", "plats", "typ", "klass"]:
        cond = F.coalesce(F.col(c), F.lit("")) == ""
        meta_blank = cond if meta_blank is None else (meta_blank & cond)
    bad_time = F.exists(
        secs,
        lambda s: F.coalesce(
            F.exists(s["tabell"], lambda r: r["time"].isNotNull() & ~is_blank(r["time"]) & ~is_valid_time(r["time"])),
            F.lit(False),
        ),
    )
    reasons = _reasons(
        ("no_url", is_blank("url")),
        ("no_key", ~F.coalesce(F.col("url").contains("arr="), F.lit(False))),
        ("no_sections", F.size(secs) == 0),
        ("empty_section", F.exists(secs, lambda s: s.isNull() | (_size0(s["tabell"]) == 0))),
        ("no_search_type", F.exists(secs, lambda s: s.isNull() | is_blank(s["sok"]))),
        ("bad_time", bad_time),
        ("blank_metadata", meta_blank),
    )
    n_rows = F.aggregate(secs, F.lit(0), lambda acc, s: acc + F.when(s.isNull(), 0).otherwise(_size0(s["tabell"])))
    return snapshots.withColumn("reasons", reasons).withColumn("n_sections", F.size(secs).cast("int")).withColumn("n_rows", n_rows.cast("int"))


def split_by_reasons(checked: DataFrame, out_path: str) -> DataFrame:
    """Write checked rows into ``status=clean`` and ``status=quarantine``, and read them back.

    A row goes to the quarantine partition when its ``reasons`` array is non-empty. Each partition is written by a scan of
    its own: one write of both would first sort all rows by status, and that sort spills where a task reads a large split.
    """
    flagged = F.size("reasons") > 0
    for status, rows in (("clean", checked.filter(~flagged)), ("quarantine", checked.filter(flagged))):
        rows.write.mode("overwrite").parquet(f"{out_path}/status={status}")
    return checked.sparkSession.read.schema(checked.withColumn("status", F.lit("")).schema).parquet(out_path)


SIGNATURE_COLUMNS = ["comp_date", "location", "comp_type", "comp_class", "organizer", "section_idx", "row_idx",
                     "search_type", "dog_full_name", "points", "faults", "time_s", "placement", "start_number"]
OCCURRENCE = ["batch_id", "comp_seq"]
ROW_KEY = [*OCCURRENCE, "section_idx", "row_idx"]


def _hash(salt: str, columns: Sequence[str]) -> Column:
    """64-bit hash of a row's columns. Hashing passes over NULLs, so which columns are NULL is hashed too."""
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def without_repeats(participants: DataFrame, columns: Sequence[str], by: Sequence[str] = ("_a",)) -> DataFrame:
    """``columns`` of the distinct rows; rows that differ in any other column stay apart.

    The other columns enter as a 128-bit hash, so that wide rows are not shuffled. Repeats are looked for after the
    shuffle only: they are few, and a task that reads a large split could not hold all its rows. Rows equal
    in ``by`` meet in one task, so that a later grouping by these columns needs no shuffle of its own.
    """
    marks = [_hash(salt, participants.columns).alias(f"_{salt}") for salt in ("a", "b")]
    return participants.select(*columns, *marks).repartition(*by).distinct().select(*columns)


def _copies(participants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates for being a copy, with their keeper (``_kb``, ``_kc``), and those of them that are none."""
    signature = [F.pmod(_hash(salt, SIGNATURE_COLUMNS), F.lit(2**31 - 1)).alias(f"_h{n}") for n, salt in enumerate("abc")]
    # Repeated rows meet in one task, and so do most rows of an occurrence; a very large one is still split.
    rows = participants.select(*OCCURRENCE, _hash("row", participants.columns).alias("_row"), *signature)
    spread = rows.withColumn("_part", F.pmod("_row", F.lit(8))).repartition(*OCCURRENCE, "_part").distinct()
    fp = ["_n", "_h0", "_h1", "_h2"]
    fingerprints = spread.groupBy(*OCCURRENCE).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(h).alias(h) for h in fp[1:]])
    fingerprints = materialize(fingerprints, "dedupe-fingerprints")
    keepers = fingerprints.groupBy(*fp).agg(F.min(F.struct(*OCCURRENCE)).alias("_k"), F.count(F.lit(1)).alias("_same")).filter("_same > 1")
    candidates = materialize(
        fingerprints.join(keepers, fp)
        .select(*OCCURRENCE, F.col("_k.batch_id").alias("_kb"), F.col("_k.comp_seq").alias("_kc"))
        .filter((F.col("batch_id") != F.col("_kb")) | (F.col("comp_seq") != F.col("_kc"))),
        "dedupe-candidates",
    )
    remove_materialized(fingerprints)
    involved = candidates.select(*OCCURRENCE).unionByName(
        candidates.select(F.col("_kb").alias("batch_id"), F.col("_kc").alias("comp_seq"))
    ).distinct()
    tup = F.struct(*[F.col(c) for c in SIGNATURE_COLUMNS]).alias("_t")
    tuple_counts = (
        without_repeats(participants.join(involved, OCCURRENCE, "left_semi"), [*OCCURRENCE, *SIGNATURE_COLUMNS])
        .groupBy(*OCCURRENCE, tup)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    keeper_counts = tuple_counts.select(
        F.col("batch_id").alias("_kb"), F.col("comp_seq").alias("_kc"), "_t", F.col("_c").alias("_kcount")
    )
    mismatched = (
        tuple_counts.join(candidates, OCCURRENCE).join(keeper_counts, ["_kb", "_kc", "_t"], "left")
        .filter(F.col("_kcount").isNull() | (F.col("_kcount") != F.col("_c")))
        .select(*OCCURRENCE)
        .distinct()
    )
    return candidates, mismatched


def repeated_loads(participants: DataFrame) -> DataFrame:
    """The (batch_id, comp_seq) of every competition that an earlier occurrence already holds, stored.

    An occurrence is the rows of one (batch_id, comp_seq), exact repeats counted once; its signature is the
    multiset of (metadata, section_idx, row_idx, search_type, dog, points,
    faults, time_s, placement, start_number) tuples, and occurrences with equal
    signatures are one competition, of which the least (batch_id, comp_seq) is
    kept.

    1. each occurrence gets a fingerprint from hashes of its rows - its row count and three sums - and the least
       occurrence per fingerprint is the keeper; only hashes are shuffled;
    2. every other occurrence with the keeper's fingerprint is checked exactly:
       its per-tuple counts must equal the keeper's (a join on the tuple); only
       rows of such pairs are moved.
       Only confirmed copies are named, so a hash collision can never lose
       a competition.
    """
    candidates, mismatched = _copies(participants)
    copies = materialize(candidates.select(*OCCURRENCE).join(mismatched, OCCURRENCE, "left_anti"), "repeated-loads")
    remove_materialized(candidates)
    return copies


def dedupe_participants(participants: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats, then keep one occurrence of each competition loaded more than once (see ``repeated_loads``).

    The rows come in slices of the row key, each sorted by it: the one shuffle of whole rows removes the repeats and
    leaves them as ``write_participants`` stores them. A report that reads few ``columns`` names them; then only
    these are moved, in no order.

    Once the result is stored, ``remove_materialized(result)`` deletes the list of repeated loads.
    """
    copies = repeated_loads(participants)
    rows = participants.join(copies, OCCURRENCE, "left_anti").select(participants.columns)
    if columns is not None:
        kept = without_repeats(rows, columns)
    else:
        others = [c for c in participants.columns if c not in ROW_KEY]
        same = Window.partitionBy(*ROW_KEY, *others).orderBy("batch_id")
        kept = rows.repartitionByRange(*ROW_KEY).withColumn("_copy", F.row_number().over(same)).filter("_copy = 1").drop("_copy")
    kept.scratch_folder = copies.scratch_folder
    return kept


# --------------------------------------------------------------------------- expected results as SQL


NORMALIZE_TIMES_SQL = f"""
WITH t AS (SELECT unnest(s.tabell).time AS time FROM (SELECT unnest(resultat) AS s FROM result_snapshots))
SELECT time, {_DUCK_T.format(t='time')} AS time_s, count(*) AS n FROM t WHERE time IS NOT NULL GROUP BY time"""

COLLECTED_URLS_SQL = "SELECT DISTINCT url FROM result_snapshots WHERE url IS NOT NULL"

VALIDATE_PARTICIPANT_ROWS_SQL = """
WITH r AS (SELECT batch_id, comp_seq, section_idx, row_idx, list_filter([
  CASE WHEN regexp_replace(dog_full_name, '[\\s\\x{a0}\\x{85}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]', '', 'g') = '' THEN 'blank_dog' END,
  CASE WHEN search_type NOT IN ('total', 'Behållare', 'Inomhus', 'Utomhus', 'Fordon') THEN 'unknown_search_type' END,
  CASE WHEN comp_class <> '' AND comp_class NOT IN ('NW1', 'NW2', 'NW3', 'ELIT') THEN 'unknown_class' END,
  CASE WHEN coalesce(start_number < 0, false) OR coalesce(placement < 0, false) OR coalesce(points < 0, false)
         OR coalesce(faults < 0, false) OR coalesce(time_s < 0, false) THEN 'negative_value' END,
  CASE WHEN points > 25 AND search_type <> 'total' THEN 'search_points_over_25' END], lambda x: x IS NOT NULL) AS reasons
  FROM participant_results)
SELECT * FROM r WHERE len(reasons) > 0"""
