"""Pseudonymise personal data (PII) with keyed surrogates, using only the DataFrame API.

E-mail and IP addresses, phone, card, account and social security numbers, secrets and people's names are each
replaced by a synthetic value of the same kind, format, script and, for names, gender.

* Coreference: all mentions of an entity get the same surrogate, across documents and spelling variants.
* Uniqueness: no two entities share a surrogate, and no surrogate is a real entity in the corpus. Given names
  are the exception to the latter: they are permuted among themselves.

The secret key is visible in Spark's query plans, and the tables in the shared folder contain the real mentions.
Protect both as you would the corpus itself.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    isnull,
    left,
    length,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from loadtally.llm.corpus import repartition_if_small
from loadtally.llm.pii_patterns import (
    GIVEN_NAME,
    GIVEN_NAMES,
    preserved_affixes,
    classify_mention,
    mention_pattern,
    names_in,
)
from loadtally.llm.surrogates import (
    normalize_identity,
    keyed_seed,
    build_name_mapping,
    propose_surrogate,
    format_surrogate,
)
from loadtally.operators.skew import DimensionTable, lookup_join
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint, checkpoint_and_measure

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.loadtally.pii.secret"

_DEMO_SECRET = "a public key for trial runs"

GivenNames = Mapping[tuple[str, str], Sequence[str]]


def get_session_secret(spark: SparkSession) -> str:
    """Return the key in `SECRET_SETTING`, falling back to a publicly known key that is only suitable for demos."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SECRET_SETTING,
        )
    return secret or _DEMO_SECRET


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    report: str | None = None,
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII throughout the ``text`` column with surrogates, leaving all other columns unchanged.

    If ``report`` names a column, it receives the ``kind`` and ``surrogate`` of each mention, in text order.
    Texts without mentions, including null and empty ones, are unchanged. Only the text is inspected, so every
    row is returned, including duplicates and rows with a null id.
    """
    if not secret:
        raise ValueError("surrogates need a secret key")
    name_mapping = build_name_mapping(secret, given_names)
    known_names = [name for names in given_names.values() for name in names]
    # Identical texts have the same mentions, so the text digest is sufficient as a join key.
    digest = unhex(sha2("text", 256)).alias("digest")
    mentions = checkpoint(
        find_mentions(
            repartition_if_small(docs.select("text")).select(digest, "text"),
            known_names,
        )
    )
    surrogates = assign_surrogates(mentions, secret, name_mapping)

    replacement = concat(
        "kept_start",
        format_surrogate(col("surrogate"), col("body"), col("kind")),
        "kept_end",
    )
    edits = lookup_join(
        mentions.distinct(), surrogates, ["kind", "identity"]
    ).withColumn("surrogate", replacement)
    sorted_edits = sort_array(collect_list(struct("place", "kind", "surrogate")))
    edits = edits.groupBy("digest").agg(sorted_edits.alias("edits"))

    docs_with_edits = DimensionTable(edits, "digest").onto(
        docs.select(struct("*").alias("row"), digest)
    )
    text = col("row.text")
    segments = split(text, mention_pattern(names_in(text, known_names)))
    parts = zip_with(
        segments,
        "edits.surrogate",
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = when(isnull("edits"), text).otherwise(array_join(parts, ""))
    if report:
        columns[report] = transform(
            coalesce("edits", array()), lambda edit: edit.dropFields("place")
        )
    return docs_with_edits.select(
        *(column.alias(name) for name, column in columns.items())
    )


def find_mentions(texts: DataFrame, given_names: list[str]) -> DataFrame:
    """Return one row per mention in ``text``, with its index (``place``), ``kind`` and ``identity``.

    The mention is the concatenation of ``kept_start``, ``body`` and ``kept_end``. All input columns except
    ``text`` are passed through.
    """
    other_cols = texts.drop("text").columns
    text = col("text")
    mention, kind = col("mention"), col("kind")
    matches = posexplode(
        regexp_extract_all(text, mention_pattern(names_in(text, given_names)), 0)
    )
    mentions = texts.select(*other_cols, matches.alias("place", "mention")).withColumn(
        "kind", classify_mention(mention, given_names)
    )
    mentions = mentions.withColumns(
        dict(zip(["kept_start", "kept_end"], preserved_affixes(mention, kind)))
    )
    body = substr(
        left(mention, length(mention) - length("kept_end")), length("kept_start") + 1
    )
    return (
        mentions.withColumn("body", body)
        .withColumn("identity", normalize_identity(col("body"), kind))
        .drop("mention")
    )


def assign_surrogates(
    mentions: DataFrame, secret: str, name_mapping: Mapping[str, str]
) -> DataFrame:
    """Assign each (``kind``, ``identity``) a ``surrogate`` that is not another entity's surrogate or identity.

    On a collision, the entity with the fewest attempts keeps the value, with ties going to the smallest identity.
    The others retry with a new seed until no collisions remain.
    """
    kind = col("kind")
    identity = col("identity")
    attempt = col("attempt")
    entities = (
        mentions.select(kind, identity)
        .distinct()
        .selectExpr("*", "0 AS attempt", "string(null) AS surrogate")
    )
    proposal = coalesce(
        "surrogate",
        propose_surrogate(kind, identity, col("seed"), attempt, name_mapping),
    )
    # Reserve real values by ranking them ahead of all proposals. Collisions on a value only occur by chance.
    stack_expr = f"stack(2, true, surrogate, false, if(kind = '{GIVEN_NAME}', null, identity)) AS (proposed, value)"
    is_first = (
        row_number().over(
            Window.partitionBy(kind, "value").orderBy("proposed", attempt, identity)
        )
        == 1
    )
    while True:
        seeded = entities.withColumn(
            "seed", keyed_seed(secret, kind, attempt, identity)
        )
        candidates = seeded.withColumn("surrogate", proposal).selectExpr(
            "kind", "identity", "attempt", stack_expr
        )
        ranked = (
            candidates.filter("value IS NOT NULL")
            .withColumn("won", is_first)
            .filter("proposed")
        )
        assignments = ranked.selectExpr(
            "kind",
            "identity",
            "attempt + int(NOT won) AS attempt",
            "if(won, value, null) AS surrogate",
        )
        entities, collisions = checkpoint_and_measure(
            assignments, count_if(isnull("surrogate"))
        )
        if not collisions:
            return entities.drop("attempt")


def query_pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the list of surrogates used."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs, get_session_secret(spark), report="entities")
    return replaced.withColumn("n_entities", size("entities"))
