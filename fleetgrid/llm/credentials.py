"""Find credentials in text and judge them by who else has them.

Candidates are matches of fixed patterns.  A hash of each candidate's value is
counted over the whole corpus by distinct owner and repository: a value that
many owners have was copied from a manual, one that a single owner has looks
live.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.common import read_documents, saved

# The kinds in the order in which spans that start together are listed:
# the pattern, the group that holds the value, and the value's least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Long mixed strings without a keyword: reported only where a single owner has them.
OPAQUE = r"(?<![A-Za-z0-9+_=-])(?=[a-z0-9+_=-]*[A-Z])(?=[A-Z0-9+_=-]*[a-z])(?=[A-Za-z+_=-]*[0-9])[A-Za-z0-9+_=-]{24,}"
BLOCK = 128         # matches whose spans are listed together
EXAMPLE_OWNERS = 3  # a value that so many owners have is an example


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of one kind: rank of the kind, start, end (in code points) and a hash of the value.

    A match starts after all text between matches so far and all matches so far.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if not group else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(whole, F.length).alias("size"),
                         value.alias("value"))
    rank = [*KINDS, "opaque"].index(kind)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value_hash:bigint>>")

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + m["size"]).alias("end"),
                        F.xxhash64(m["value"]).alias("value_hash"))
        return F.struct((start + F.coalesce(m["size"], F.lit(0))).alias("at"), F.when(
            F.length(m["value"]) >= least, F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    # Adding to a list copies it, so spans gather in short lists, which join at the end.
    def walk(found: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), F.array(none).alias("blocks")),
            lambda s, first: F.aggregate(
                F.slice(found, first, BLOCK), F.struct(s["at"].alias("at"), none.alias("spans")), step,
                lambda b: F.struct(b["at"].alias("at"), F.concat(s["blocks"], F.array(b["spans"])).alias("blocks"))),
            lambda s: F.flatten(s["blocks"]))

    # As an element of an array, the matches are found once and not again for each list.
    return F.when(F.size(whole) > 0, F.transform(F.array(found), walk)[0]).otherwise(none)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then kind, comma-joined."""
    names = F.array(*map(F.lit, [*KINDS, "opaque"]))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def ownership(candidates: DataFrame) -> DataFrame:
    """How many owners and repositories have each value_hash.

    Takes value_hash, owner and repository.  Repeats fall away before a hash is
    gathered, so a value in a third of the corpus costs one row per repository.
    """
    places = candidates.distinct()
    by_owner = places.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories"))


def scan_secrets(documents: DataFrame, owner: str = "source", repository: Column | None = None) -> DataFrame:
    """Credentials in each document, with those that look live.

    Takes doc_id, text and the owner's column; ``repository`` defaults to the
    owner.  Returns one row for each row of ``documents``: doc_id, n_assign,
    n_access, n_hex, base_sha256 (of the listed spans of these kinds), spans
    (also opaque strings that one owner has), n_live (values of one owner) and
    n_examples (values of EXAMPLE_OWNERS owners or more).  Null or empty texts
    have no spans; a missing owner counts as one owner of its own.
    """
    text = F.coalesce("text", F.lit(""))
    own = F.coalesce(F.col(owner).cast("string"), F.lit(""))
    kinds = {k: _spans(text, k, *v) for k, v in KINDS.items()} | {"opaque": _spans(text, "opaque", OPAQUE, 0, 24)}
    rows = saved(documents.select(
        "doc_id", own.alias("owner"), F.coalesce(repository if repository is not None else own, F.lit("")).alias("repository"),
        *(c.alias(k) for k, c in kinds.items())).withColumn("row", F.monotonically_increasing_id()))
    found = (rows.select("row", "owner", "repository", F.explode(F.concat(*kinds)).alias("span"))
             .withColumn("value_hash", F.col("span.value_hash")))
    judged = found.join(ownership(found.select("value_hash", "owner", "repository")), "value_hash")
    by_row = judged.groupBy("row").agg(
        F.count_if(F.col("n_owners") == 1).alias("n_live"), F.count_if(F.col("n_owners") >= EXAMPLE_OWNERS).alias("n_examples"),
        F.collect_list(F.when((F.col("span.rank") == len(KINDS)) & (F.col("n_owners") == 1), F.col("span"))).alias("added"))
    base = F.concat(*KINDS)
    added = F.when(F.col("added").isNull(), F.filter(base, lambda s: F.lit(False))).otherwise(F.col("added"))
    return rows.join(by_row, "row", "left").select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, added)).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; a source's documents of one language are a repository."""
    return scan_secrets(read_documents(spark, data_dir, "doc_id", "text", "source", "lang"),
                        repository=F.concat_ws("/", "source", "lang"))
