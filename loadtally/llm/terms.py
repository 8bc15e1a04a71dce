"""Term counting and selection. A term is a lowercased word or a prefix stem such as ``insul*``."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from loadtally.llm.arrays import Batches, chunks, distinct, flatten, to_list_array

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARKER = "*"

# Each word expands to several terms, so a chunk needs far more memory than its raw text.
_CHUNK_BYTES = 1 << 20
# Cap on the hits that a single text contributes to a stem.
_MAX_HITS = 3
_WORD_SEPARATOR = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix, sorted by row, counting the distinct words in each text that match each term."""

    vocabulary: pa.Array
    n_texts: int
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per stored entry) by row."""
        return np.bincount(self.rows, values, self.n_texts)

    def by_term(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per stored entry) by column."""
        return np.bincount(self.terms, values, len(self.vocabulary)).astype(np.float64)


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the ``vocabulary`` terms in each full text, or all observed terms if no vocabulary is given."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().cast(pa.string()).dictionary_encode()
    token_words = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), _WORD_SEPARATOR
    )
    words = token_words.flatten().dictionary_encode()

    lengths = pc.utf8_length(words.dictionary)
    prefixes = {
        n: pc.utf8_slice_codeunits(words.dictionary, 0, n) for n in STEM_LENGTHS
    }
    stems = {
        n: pc.binary_join_element_wise(prefix, STEM_MARKER, "")
        for n, prefix in prefixes.items()
    }
    forms = {1: words.dictionary} | stems
    candidates = pa.concat_arrays(
        [
            pc.if_else(pc.greater_equal(lengths, n), form, None)
            for n, form in forms.items()
        ]
    )
    vocabulary = candidates.drop_null().unique() if vocabulary is None else vocabulary
    word_terms = (
        pc.index_in(candidates, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
        .T
    )

    token_ids = pc.list_parent_indices(token_words).to_numpy()
    word_ids = words.indices.to_numpy()
    in_vocab = (word_terms >= 0).any(axis=1)[word_ids]
    vocab_words = to_list_array(
        word_ids[in_vocab],
        np.searchsorted(token_ids[in_vocab], np.arange(len(token_words) + 1)),
    )
    token_positions, word_ids = flatten(vocab_words.take(encoded_tokens.indices))
    rows, word_ids = np.divmod(
        distinct(
            pc.list_parent_indices(tokens).to_numpy()[token_positions] << 32 | word_ids
        ),
        1 << 32,
    )
    packed_keys, counts = np.unique(
        (rows[:, None] << 32 | word_terms[word_ids])[word_terms[word_ids] >= 0],
        return_counts=True,
    )
    return TermCounts(vocabulary, len(texts), *np.divmod(packed_keys, 1 << 32), counts)


def select_predictive_terms(
    sample: DataFrame, max_terms: int, min_texts: int
) -> tuple[TermCounts, np.ndarray]:
    """Select up to ``max_terms`` terms that predict a high ``target`` (0 to 1) in a sample of bounded size.

    A term qualifies if most of its hits are positive and it occurs in roughly ``min_texts`` or more positive texts.
    Returns the sample's counts for the selected terms, and its targets.
    """
    partial_sums = sample.mapInArrow(
        _term_sums, "term string, texts double, lead double"
    )
    term_stats = partial_sums.groupBy("term").agg(
        F.round(F.sum("texts")).alias("texts"), F.round(F.sum("lead"), 6).alias("lead")
    )
    top_terms = (
        term_stats.filter((col("texts") >= min_texts) & (col("lead") > 0))
        .orderBy(desc("lead"), "term")
        .limit(max_terms)
    )
    vocabulary = pa.array([row.term for row in top_terms.collect()], pa.string())

    schema = "target double, terms array<int>, counts array<int>"
    table = sample.mapInArrow(partial(_term_rows, vocabulary), schema).toArrow()
    matrix = TermCounts(
        vocabulary, len(table), *flatten(table["terms"]), flatten(table["counts"])[1]
    )
    return matrix, table["target"].to_numpy()


def _term_sums(batches: Batches) -> Batches:
    """Yield partial sums per term: ``texts`` (positive text count) and ``lead`` (positive minus negative hits)."""
    for chunk in chunks(batches, limit=_CHUNK_BYTES):
        matrix = count_terms(chunk["text"])
        targets = chunk["target"].to_numpy()[matrix.rows]
        net_hits = matrix.by_term(
            np.minimum(matrix.counts, _MAX_HITS) * (2 * targets - 1)
        )
        yield pa.record_batch(
            {
                "term": matrix.vocabulary,
                "texts": matrix.by_term(targets),
                "lead": net_hits,
            }
        )


def _term_rows(vocabulary: pa.Array, batches: Batches) -> Batches:
    for chunk in chunks(batches, limit=_CHUNK_BYTES):
        matrix = count_terms(chunk["text"], vocabulary)
        offsets = np.searchsorted(matrix.rows, np.arange(len(chunk) + 1))
        terms = to_list_array(matrix.terms.astype(np.int32), offsets)
        counts = to_list_array(matrix.counts.astype(np.int32), offsets)
        yield pa.record_batch(
            {"target": chunk["target"], "terms": terms, "counts": counts}
        )
