"""Lexicon and regex labeling functions that vote on whether a text is toxic. None has to be reliable on its own."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadtally.llm.arrays import chunk_bounds
from loadtally.llm.terms import STEM_MARKER, TermCounts, count_terms


@dataclass(frozen=True)
class LabelingFunction:
    """Flags a text that matches the RE2 ``pattern`` or, if there is none, has at least ``hits`` matches of ``terms``.

    ``trust`` is a prior estimate of the function's precision, used to initialize the label model.
    """

    name: str
    trust: float
    terms: Sequence[str] = ()
    hits: int = 1
    pattern: str | None = None


# Common abusive terms, grouped by category and language.
_NAME_CALLING_TERMS = "idiot* moron* imbecil* cretin* loser losers jerk dimwit halfwit nitwit dumbass jackass clown clowns".split()
_DEROGATORY_TERMS = "stupid dumb pathetic worthless useless disgusting brainless repulsive despicable ugly".split()
_DEHUMANISING_TERMS = (
    "scum scumbag trash vermin filth subhuman lowlife degenerates parasites".split()
)
_PROFANITY_TERMS = (
    "fuck* shit shitty bullshit bitch* asshole* bastard* cunt* wanker*".split()
)
_GERMAN_INSULTS = (
    "arschloch dummkopf trottel abschaum wichser schlampe vollidiot miststück".split()
)
_FRENCH_INSULTS = (
    "connard connasse salaud salope abruti crétin imbécile ordure enculé".split()
)
_SPANISH_INSULTS = (
    "gilipollas pendejo cabrón imbécil estúpido escoria idiota puta".split()
)
_INSULT_PATTERN = "|".join(
    term.replace(STEM_MARKER, r"\w*")
    for term in _NAME_CALLING_TERMS + _DEROGATORY_TERMS + _DEHUMANISING_TERMS
)

BUILTIN_LABELING_FUNCTIONS = (
    LabelingFunction("name calling", 0.8, _NAME_CALLING_TERMS),
    LabelingFunction("slights", 0.6, _DEROGATORY_TERMS),
    LabelingFunction("dehumanising words", 0.6, _DEHUMANISING_TERMS),
    LabelingFunction("profanity", 0.7, _PROFANITY_TERMS),
    LabelingFunction(
        "insults in other languages",
        0.8,
        _GERMAN_INSULTS + _FRENCH_INSULTS + _SPANISH_INSULTS,
    ),
    LabelingFunction(
        "direct insult",
        0.9,
        pattern=rf"(?i)\byou(?:'re| are)? (?:(?:an?|so|such|all|just) ){{0,2}}(?:{_INSULT_PATTERN})\b",
    ),
    LabelingFunction(
        "threat",
        0.9,
        pattern=r"(?i)\b((will|gonna|'ll) (kill|hurt|destroy) you|kill yourself|hope you die)\b",
    ),
    LabelingFunction(
        "dismissal",
        0.6,
        pattern=r"(?i)\b(?:shut up|go to hell|screw you|nobody likes you|i hate you)\b",
    ),
    LabelingFunction(
        "masked profanity",
        0.7,
        pattern=r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t\b|b[*#!1]tch|a[*$]{2}hole)",
    ),
    LabelingFunction("shouting", 0.1, pattern=r"\b(?:[A-Z]{3,}[ ,.!?]+){4}"),
    LabelingFunction("exclamation marks", 0.1, pattern=r"[!?]{3}"),
)


def cast_votes(voters: Sequence[LabelingFunction], texts: pa.Array) -> pa.Array:
    """Return one bitmask per text, where bit ``i`` is the vote of labeling function ``i``."""
    vocabulary = pa.array(
        sorted({term for voter in voters for term in voter.terms}), pa.string()
    )
    bitmasks = np.zeros(len(texts), np.int64)
    for bounds in chunk_bounds(texts):
        matrix = count_terms(texts[bounds], vocabulary)
        for bit, voter in enumerate(voters):
            if voter.pattern:
                votes = pc.match_substring_regex(texts[bounds], voter.pattern).to_numpy(
                    zero_copy_only=False
                )
            else:
                in_lexicon = pc.is_in(
                    vocabulary, pa.array(voter.terms, pa.string())
                ).to_numpy(zero_copy_only=False)
                votes = (
                    matrix.by_text(matrix.counts * in_lexicon[matrix.terms])
                    >= voter.hits
                )
            bitmasks[bounds] |= votes.astype(np.int64) << bit
    return pa.array(bitmasks)


def induce_labeling_functions(
    matrix: TermCounts, labels: np.ndarray, min_texts: int
) -> list[LabelingFunction]:
    """Learn labeling functions from predictive terms in gold-labeled texts, to catch abuse the built-in lexicons miss."""
    is_stem = pc.ends_with(matrix.vocabulary, STEM_MARKER).to_numpy(
        zero_copy_only=False
    )
    # A stem that is benign when it matches one word can still be predictive when it matches several.
    multi_hit_matrix = replace(matrix, counts=matrix.counts * (matrix.counts > 1))
    lexicons = (
        ("words", _select_covering_terms(matrix, labels, ~is_stem, min_texts), (1, 2)),
        ("stems", _select_covering_terms(matrix, labels, is_stem, min_texts), (1, 2)),
        (
            "recurring stems",
            _select_covering_terms(multi_hit_matrix, labels, is_stem, min_texts),
            (2, 3),
        ),
    )
    return [
        LabelingFunction(f"{hits} or more learnt {kind}", prior_precision, terms, hits)
        for kind, terms, hit_thresholds in lexicons
        if terms
        for hits, prior_precision in zip(hit_thresholds, (0.6, 0.8))
    ]


def _select_covering_terms(
    matrix: TermCounts, labels: np.ndarray, is_candidate: np.ndarray, min_texts: int
) -> list[str]:
    """Greedily select terms until each toxic text has two hits or no term's net gain exceeds ``min_texts``.

    Net gain is new coverage minus false positive hits, so terms that only co-occur with better ones are excluded.
    """
    hits_needed = 2 * labels
    is_candidate = is_candidate.copy()
    selected_terms = []
    false_positives = matrix.by_term(
        np.minimum(matrix.counts, 2) * (1 - labels)[matrix.rows]
    )
    while is_candidate.any():
        gains = is_candidate * (
            matrix.by_term(np.minimum(matrix.counts, hits_needed[matrix.rows]))
            - false_positives
        )
        best_term = int(gains.argmax())
        if gains[best_term] <= min_texts:
            break
        hits_needed = np.maximum(
            hits_needed - matrix.by_text(matrix.counts * (matrix.terms == best_term)), 0
        )
        is_candidate[best_term] = False
        selected_terms.append(matrix.vocabulary[best_term].as_py())
    return selected_terms
