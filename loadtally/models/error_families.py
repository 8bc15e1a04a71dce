"""Cluster error messages that describe the same fault but differ in details and wording.

1. Tokenize each message into a *shape*: its words without numbers, paths, host names or quoted values.
2. Reduce each shape to a *template* by dropping variable words, which are identified from bigram
   frequencies across all messages.
3. Link templates with similar word sets. Each connected component is an error *family*.

Each step runs on the distinct output of the previous one, so the data shrinks at every step. The
number of families does not need to be known in advance.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from loadtally.functions.outcomes import error_message, failed
from loadtally.operators.attempts import VALID_EVENTS_SQL
from loadtally.operators.graphs import connected_components
from loadtally.operators.skew import lookup_join
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint

_QUOTED_TEXT_PATTERN = r"""(?<!\p{L})(?:"[^"\n]*+"|'[^'\n]*+'|[„“«][^„“”«»\n]*+[“”»])"""
_TOKEN_DELIMITER_PATTERN = r"[\s,;:=()\[\]{}]+"
_IDENTIFIER_PATTERN = r"[0-9/\\@]"
_WORD_PATTERN = r"([\p{L}\p{M}]++(?:\.[\p{L}\p{M}]++)*+)"

# A bigram is variable if its frequency is below this fraction of the message's highest bigram frequency.
_SLOT_SHARE = 0.2

# Templates with a Jaccard similarity of 0.5 collide in at least one LSH band with 99.9% probability.
_BANDS, _HASHES_PER_BAND = 24, 2


def cluster_error_messages(events: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return each distinct error message with its failure count and family.

    ``family_example`` is the family's most frequent message and ``family_failures`` its total count.
    ``min_similarity`` is the minimum Jaccard similarity of word sets required to link two templates.
    """
    messages = checkpoint(
        events.filter(failed())
        .groupBy(coalesce(error_message(), lit("")).alias("message"))
        .agg(count("*").alias("failures"))
        .withColumn("words", _tokenize(col("message")))
        .withColumn("shape", xxhash64("words"))
    )
    templates = checkpoint(_extract_templates(messages))
    edges = _find_similar_templates(
        templates.select("template", "words").distinct(), min_similarity
    )
    families = connected_components(edges).toDF("template", "family_id")

    members = lookup_join(
        lookup_join(messages, templates.drop("words"), ["shape"]),
        families,
        ["template"],
    ).select(
        coalesce("family_id", "template", "shape").alias("family_id"),
        "message",
        "failures",
    )
    summaries = members.groupBy("family_id").agg(
        min_by("message", struct(-col("failures"), length("message"), "message")).alias(
            "family_example"
        ),
        F.sum("failures").alias("family_failures"),
    )
    return lookup_join(members, summaries, ["family_id"])


def _tokenize(message: Column) -> Column:
    tokens = split(
        regexp_replace(lower(message), _QUOTED_TEXT_PATTERN, " "),
        _TOKEN_DELIMITER_PATTERN,
    )
    cleaned_text = array_join(
        F.filter(tokens, lambda token: ~token.rlike(_IDENTIFIER_PATTERN)), " "
    )
    return regexp_extract_all(cleaned_text, lit(_WORD_PATTERN))


def _extract_templates(messages: DataFrame) -> DataFrame:
    """Return the sorted set of constant ``words`` and its hash, ``template``, for each non-empty ``shape``.

    A bigram is dropped only if it is rare by both shape count and failure count. A frequent error
    therefore keeps its words even if many other messages share its prefix, and a rare one keeps them
    unless many do.
    """
    bigrams = transform(
        "words", lambda word, index: concat_ws(" ", get("words", index - 1), word)
    )
    occurrences = (
        messages.groupBy("shape", "words")
        .agg(F.sum("failures").alias("failures"))
        .select("shape", "failures", explode(array_distinct(bigrams)).alias("pair"))
    )
    frequencies = occurrences.groupBy("pair").agg(
        count("*").alias("in_shapes"), F.sum("failures").alias("in_all")
    )

    def is_frequent(count_col: str) -> Column:
        return col(count_col) >= _SLOT_SHARE * F.max(count_col).over(
            Window.partitionBy("shape")
        )

    constant_words = array_distinct(flatten(collect_list(split("pair", " "))))
    return (
        lookup_join(occurrences, frequencies, ["pair"])
        .withColumn("fixed", is_frequent("in_shapes") | is_frequent("in_all"))
        .filter("fixed")
        .groupBy("shape")
        .agg(sort_array(constant_words).alias("words"))
        .withColumn("template", xxhash64("words"))
    )


def _find_similar_templates(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges between similar templates, using MinHash locality-sensitive hashing (LSH).

    Each template is compared with one representative per bucket to avoid all-pairs comparisons.
    Representatives are chosen independently per band, so one poor choice does not prevent a match.
    """

    def minhash(hash_index: int) -> Column:
        return array_min(
            transform("words", lambda word: xxhash64("band", lit(hash_index), word))
        )

    bucketed = templates.withColumn(
        "band", explode(sequence(lit(1), lit(_BANDS)))
    ).withColumn("bucket", xxhash64(*map(minhash, range(_HASHES_PER_BAND))))
    representatives = bucketed.groupBy("bucket").agg(
        min_by(struct("template", "words"), xxhash64("band", "template")).alias(
            "leader"
        )
    )
    intersection_size = size(array_intersect("words", "leader.words"))
    return (
        lookup_join(bucketed, representatives, ["bucket"])
        .filter(
            intersection_size
            >= min_similarity * size(array_union("words", "leader.words"))
        )
        .select(col("template").alias("src"), col("leader.template").alias("dst"))
    )


def query_error_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `cluster_error_messages` on ``task_events``."""
    return cluster_error_messages(read_table(spark, data_dir, "task_events"))


MESSAGE_COUNTS_SQL = f"""
SELECT coalesce(message, '') AS message, count(*) AS failures
FROM {VALID_EVENTS_SQL} WHERE reason <> 'Success' GROUP BY ALL
"""
