"""Mix sources to target weights by Poisson replication.

A source's repetition rate is its target share of the text over its present
share.  Each document draws its number of copies from a Poisson distribution with
that mean, by inverting the distribution at a number hashed from the seed and the
document's id: runs repeat exactly, and no document needs to know of any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import read_table, stored

# A rate above this is drawn as a sum of equal parts, so that exp(-rate) stays a normal double.
MAX_PART = 500.0


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                 epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per source: its characters, and the mean number of copies that meets its target.

    ``weights`` names each source's share of the result (any scale; sources left
    out get 0).  Without it, a source's share is its present share to the power
    ``flatten``, which raises small sources and lowers large ones.  The result
    has ``epochs`` times the characters of the input.  A null source is a source
    of its own, weighted like the others or absent from ``weights``.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.char_length(F.coalesce(F.col(text_col), F.lit("")))).cast("double").alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(float(flatten)))
    else:
        named = F.create_map(*[F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))]) \
            if weights else F.lit(None).cast("map<string,double>")
        weight = F.when(F.col("source").isNull(), 0.0).otherwise(F.coalesce(named[F.col("source")], F.lit(0.0)))
    sizes = sizes.select("source", "chars", F.when(F.col("chars") > 0, weight).otherwise(0.0).alias("weight"))
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_chars") * float(epochs) / F.col("chars")
    return sizes.crossJoin(total).select(
        "source", "chars", F.when((F.col("chars") > 0) & (F.col("all_weight") > 0), rate).otherwise(0.0).alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Add the number of parts a rate is drawn in and the cumulative Poisson distribution of one part."""
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_PART)).cast("int")
    part = F.col("rate") / F.col("parts")
    start = F.struct(F.exp(-part).alias("p"), F.exp(-part).alias("below"), F.array(F.exp(-part)).alias("cdf"))

    def step(acc, k):
        p = acc["p"] * part / k
        below = acc["below"] + p
        return F.struct(p.alias("p"), below.alias("below"), F.concat(acc["cdf"], F.array(below)).alias("cdf"))

    last = (part + 12 * F.sqrt(part) + 20).cast("int")  # the tail beyond is smaller than a double can tell from 1
    return rates.withColumn("parts", parts).withColumn(
        "cdf", F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["cdf"]))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source", copy_col: str | None = None) -> DataFrame:
    """Each row of ``docs`` repeated by its draw, in an order shuffled over the whole result.

    ``rates`` has a ``source`` and a ``rate`` column.  ``copy_col`` adds the
    copy's number, from 1.  Defined cases: a source without a rate yields no
    rows; rows with equal ids draw alike; a row without an id draws by all its values.
    """
    values = F.when(F.col(id_col).isNull(), F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map<" not in kind]))
    table = stored(_with_distribution(rates.select("source", "rate")), "source-rates").select(
        F.struct("source", "parts", "cdf").alias("rates"))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("id"), values.alias("values"), F.col(source_col).alias("of"))
    joined = rows.join(table, F.col("of").eqNullSafe(F.col("rates.source")))

    def draw(part):
        u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id"), F.col("values"), part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(F.col("rates.cdf"), lambda below: below <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("rates.parts")), F.lit(0), lambda acc, part: acc + draw(part))
    drawn = joined.select("row", "id", "values", copies.alias("copies")).where("copies > 0")
    place = F.xxhash64(F.lit(seed), F.lit("place"), "id", "values", "copy")
    columns = [F.col("row").getField(c).alias(c) for c in docs.columns]
    return (drawn.select("row", "id", "values", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("row", "copy", place.alias("place")).repartition("place").sortWithinPartitions("place")
            .select(*columns, *([F.col("copy").alias(copy_col)] if copy_col else [])))


def source_mix_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents repeated so that small sources gain and large ones give way, at the size of the input."""
    docs = read_table(spark, base, "documents")
    return mix_sources(docs, source_rates(docs), copy_col="copy")
