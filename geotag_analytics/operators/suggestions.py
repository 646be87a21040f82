"""Complaint types that fit a report, learned from typed reports by counting.

Each column says something about a report's type: its district, its place, its
office, the most telling word of its comment.  For every value of a column, the
types of the reports with it are counted and compared with how common the types
are in general.  Columns differ in worth, and some say nothing, so each one's
weight is what it adds to the likelihood of types it was not counted with; that
follows from the same counts, by leaving out one report at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotag_analytics.functions import UNKNOWN, row_hash
from geotag_analytics.session import checkpointed

SUGGESTED = 3
#: Reports by which each value is taken to follow the general distribution.
PRIOR_REPORTS = 30.0
#: What a word must add to the log-likelihood of all its reports to be telling and not a chance find.
TELLING = 12.0
PLACE_DEGREES = 0.02


def features() -> dict[str, Column]:
    """The columns that suggestions are learned from; empty where a report has no value."""
    name = F.trim(F.regexp_replace(F.trim("district"), "^เขต", ""))
    place = F.concat_ws(",", *[F.rint(F.col(axis) / PLACE_DEGREES).cast("long") for axis in ("lat", "lon")])
    known = {
        "district": name,
        "subdistrict": F.trim("subdistrict"),
        "place": F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), place),
        "office": F.trim(F.split("organization", ",")[0]),
    }
    return {column: F.coalesce(value, F.lit("")).alias(column) for column, value in known.items()}


def words(comment: Column | str) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(comment), r"[\s\p{Punct}]+"), lambda word: word != ""))


def _ratios(counted: DataFrame, shares: DataFrame, by: list[str]) -> DataFrame:
    """How much likelier a type is with a value than in general (``fit``), and the same without the report asked about."""
    of_value = Window.partitionBy(*by)
    known = counted.withColumn("total", F.sum("n").over(of_value)).join(shares, "primary_type")

    def ratio(less: int) -> Column:
        expected = PRIOR_REPORTS * F.col("share")
        return F.log((F.col("n") - less + expected) / (F.col("total") - less + PRIOR_REPORTS) / F.col("share"))

    # Against types never seen with the value, which all have the same ratio to their share.
    unseen = F.log(PRIOR_REPORTS / (F.col("total") + PRIOR_REPORTS))
    return known.select(*by, "primary_type", "n", (ratio(0) - unseen).alias("fit"), (F.col("n") * ratio(1)).alias("gain"))


def _with_telling_word(rows: DataFrame, telling: DataFrame) -> DataFrame:
    """Add ``word``, the word of each comment that says most about the type."""
    found = (
        rows.select("record_id", F.explode(words("comment")).alias("word"))
        .join(telling, "word")
        .groupBy("record_id")
        .agg(F.max_by("word", F.struct("worth", "word")).alias("word"))
    )
    return rows.join(found, "record_id", "left").fillna("", ["word"])


def suggest_types(reports: DataFrame, holdout: float = 0.2, seed: int = 42, suggested: int = SUGGESTED) -> DataFrame:
    """``record_id`` and ``suggested_types``, likeliest first, for every distinct record id.

    Learns from the reports with a known type outside the hashed holdout.  With
    fewer different types than asked for, all are suggested.
    """
    columns = features()
    # Rows without an id can't be told apart, so they have no suggestion.
    reports = reports.where("record_id IS NOT NULL")
    typed = (F.col("primary_type") != UNKNOWN) & (row_hash("record_id", seed) >= F.lit(holdout * 2**32))
    # One row stands for all with its id, in the counts as well.
    rows = checkpointed(
        reports.groupBy("record_id")
        .agg(F.min(F.struct(F.when(typed, F.col("primary_type")).alias("primary_type"), "comment", *columns.values())).alias("row"))
        .select("record_id", "row.*")
    )
    train = rows.where("primary_type IS NOT NULL")
    types = train.groupBy("primary_type").agg(F.count("*").alias("n"))
    shares = checkpointed(types.select("primary_type", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share")))

    by_word = train.select("primary_type", F.explode(words("comment")).alias("word")).groupBy("word", "primary_type").agg(F.count("*").alias("n"))
    telling = checkpointed(
        _ratios(by_word, shares, ["word"])
        .groupBy("word")
        .agg(F.sum("gain").alias("gain"), (F.sum("gain") / F.sum("n")).alias("worth"))
        .where(F.col("gain") >= TELLING)
        .select("word", "worth")
    )
    names = list(columns)
    if not telling.isEmpty():
        rows, names = checkpointed(_with_telling_word(rows, telling)), [*names, "word"]
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).alias("value")) for name in names]))
    counted = (
        rows.where("primary_type IS NOT NULL")
        .select("primary_type", values.alias("v"))
        .where("v.value != ''")
        .groupBy("v.column", "v.value", "primary_type")
        .agg(F.count("*").alias("n"))
    )
    fits = checkpointed(_ratios(counted, shares, ["column", "value"]))
    gains = {row["column"]: row["gain"] for row in fits.groupBy("column").agg(F.sum("gain").alias("gain")).collect()}
    names = [name for name in names if gains.get(name, 0.0) > 0]
    whole = sum(gains[name] for name in names)

    # Reports with the same values have the same suggestions, so each combination is scored once.
    scored = rows.select(*names).distinct() if names else shares.limit(1).select()
    ranked = F.array_sort(F.collect_list(F.struct((-F.log("share")).alias("rarity"), "primary_type")))
    scored = scored.crossJoin(F.broadcast(shares.agg(ranked.alias("types"))))
    for name in names:
        entry = F.struct("primary_type", (F.col("fit") * (gains[name] / whole)).alias("fit"))
        of_value = fits.where(F.col("column") == name).groupBy(F.col("value").alias(name))
        scored = scored.join(of_value.agg(F.map_from_entries(F.collect_list(entry)).alias(f"fits_{name}")), name, "left")

    def cost(kind: Column) -> Column:
        found = kind["rarity"]
        for name in names:
            found = found - F.coalesce(F.col(f"fits_{name}")[kind["primary_type"]], F.lit(0.0))
        return F.struct(found.alias("cost"), kind["primary_type"].alias("primary_type"))

    best = F.slice(F.array_sort(F.transform("types", cost)), 1, suggested)["primary_type"].alias("suggested_types")
    scored = scored.select(*names, best)
    joined = rows.join(scored, names) if names else rows.join(scored, F.lit(True), "left")
    return joined.select("record_id", F.coalesce("suggested_types", F.array().cast("array<string>")).alias("suggested_types"))
