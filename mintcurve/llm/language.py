"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split, left to right, into the longest phrases that occur in a language's
sample. The phrase count times the encoding cost per phrase estimates the cross entropy, and the
language with the lowest estimate is predicted. Longest matches are found with a suffix automaton
built from each sample.
"""

from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintcurve.llm.documents import document_id, document_text, stored
from mintcurve.llm.words import (
    byte_lengths,
    normalize_texts,
    map_texts,
    concat_ranges,
    utf8_bytes,
)
from mintcurve.operators.joins import join_lookup

UNDETERMINED = "und"

# Texts are split into lanes of this size for vectorized parsing. Phrases never span lanes.
LANE_BYTES = 512

_LETTER = r"\pL"
_EXCERPT_CHARS = 256
# Pads the last lane of a text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


@dataclass
class SuffixAutomaton:
    """Automaton that matches the substrings of a sample. Edge ``i`` goes from state ``sources[i]``
    to ``targets[i]`` on byte ``labels[i]``. State 1 is the root, and state 0 matches nothing.
    """

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    sample_length: int

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase: an offset in the sample, plus a length or an unseen byte.

        Without the second term, a very short sample would encode any text more cheaply than the
        sample of the text's true language.
        """
        return np.log2(self.sample_length + 1) + 8

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte-to-column lookup and the flat transition table, indexed by ``state + column``.

        Where a match cannot be extended, the entry is the bitwise complement of the state that
        starts a new phrase. The tables are ten times the size of the edge arrays, so each task
        builds them locally.
        """
        alphabet = np.unique(self.labels)
        unknown_col = len(alphabet)
        padding_col = len(alphabet) + 1
        width = len(alphabet) + 2
        byte_to_col = np.full(256, unknown_col, np.uint8)
        byte_to_col[[*alphabet, _PADDING]] = [*range(unknown_col), padding_col]
        columns = byte_to_col[self.labels]
        is_root_edge = self.sources == 1
        restarts = np.array([~0] * padding_col + [0], np.int32)
        restarts[columns[is_root_edge]] = ~(self.targets[is_root_edge] * width)
        transitions = np.tile(restarts, (self.targets.max(initial=1) + 1, 1))
        transitions[self.sources, columns] = self.targets * width
        return byte_to_col, transitions.ravel()


def build_automaton(sample: bytes) -> SuffixAutomaton:
    """Build the suffix automaton of ``sample`` (at most two states and three edges per byte)."""
    edges = _build_suffix_edges(sample)
    return SuffixAutomaton(
        np.repeat(
            np.arange(1, len(edges) + 1, dtype=np.int32),
            [len(outgoing) for outgoing in edges],
        ),
        np.array([byte for outgoing in edges for byte in outgoing], np.uint8),
        np.array(
            [target + 1 for outgoing in edges for target in outgoing.values()], np.int32
        ),
        len(sample),
    )


def count_phrases(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Count the phrases in each text under each automaton. An unseen byte counts as one phrase."""
    lengths = byte_lengths(texts)
    lane_counts = -(-lengths // LANE_BYTES)
    lanes = np.full(lane_counts.sum() * LANE_BYTES, _PADDING, np.uint8)
    lanes[
        concat_ranges((np.cumsum(lane_counts) - lane_counts) * LANE_BYTES, lengths)
    ] = utf8_bytes(texts)
    bytes_by_step = np.ascontiguousarray(lanes.reshape(-1, LANE_BYTES).T)
    lane_rows = np.repeat(np.arange(len(texts)), lane_counts)

    counts = np.zeros((len(texts), len(automata)))
    for i, automaton in enumerate(automata):
        state, phrases_per_lane = np.zeros((2, len(lane_rows)), np.int32)
        byte_to_col, transitions = automaton.tables
        for columns in byte_to_col.take(bytes_by_step):
            transition = transitions.take(state + columns)
            restart_mask = transition >> 31
            phrases_per_lane -= restart_mask
            state = transition ^ restart_mask
        counts[:, i] = np.bincount(lane_rows, phrases_per_lane, len(texts))
    return counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model holding the sorted ``languages`` and their broadcast automata."""

    languages: list[str]
    automata: Broadcast

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, without a shuffle.

        Predictions use the full text and no other column; null and duplicate ids pass through.
        The score is the top language's softmax probability over negated, cost-weighted phrase
        counts, times the fraction of the text's letter bytes seen in its sample, which is low for
        a different script. Ties are broken by language name. Null texts and texts without letters
        get ``und`` with score 0, as do all texts if the model has no languages. Empty input gives
        empty output.
        """
        return docs.select(document_id(), self._guess().alias("guess")).select(
            "doc_id", "guess.*"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 1 / 3) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``.

        A model with no languages cannot score texts, so it keeps every text containing a letter.
        """
        if not self.languages:
            return docs.filter(document_text().rlike(_LETTER))
        return docs.filter(
            self._guess()["score"] >= max(min_score, np.finfo(float).tiny)
        )

    def _guess(self) -> Column:
        languages = self.languages
        broadcast_automata = self.automata
        automata = []

        def predict_batch(texts: pa.Array) -> pa.Array:
            if not automata:
                automata.extend(
                    SuffixAutomaton(*fields) for fields in broadcast_automata.value
                )
            return _predict_languages(texts, languages, automata)

        return map_texts(
            predict_batch, document_text(), "lang_pred string, score double"
        )


def fit_languages(
    labelled_docs: DataFrame,
    sample_bytes: int = 64 << 10,
    total_sample_bytes: int = 1 << 20,
) -> LanguageIdentifier:
    """Fit a language identifier on rows that have a ``lang`` and at least one letter in ``text``.

    Each language is represented by a sample of at most ``sample_bytes``, built from short excerpts
    of hash-sampled texts. Samples shrink when there are many languages, so ``total_sample_bytes``
    bounds the data collected and broadcast. Texts are deduplicated and the ``und`` label is ignored.
    """
    texts = labelled_docs.select(
        F.col("lang").cast("string"), document_text().alias("text")
    )
    texts = texts.filter((F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER))
    texts = texts.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    text_counts = stored(
        texts.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    bytes_per_language = total_sample_bytes // max(text_counts.count(), 1)
    if bytes_per_language < _EXCERPT_CHARS:
        raise ValueError("too many languages for total_sample_bytes")
    max_bytes = min(sample_bytes, bytes_per_language)

    samples = {}
    for language, excerpts in sorted(
        _sample_excerpts(texts, text_counts, max_bytes).collect()
    ):
        normalized = _normalize_texts(pa.array([" ".join(excerpts)]))
        samples[language] = utf8_bytes(normalized)[:max_bytes].tobytes()
    automata = [astuple(build_automaton(sample)) for sample in samples.values()]
    return LanguageIdentifier(
        list(samples), labelled_docs.sparkSession.sparkContext.broadcast(automata)
    )


def _sample_excerpts(
    texts: DataFrame, text_counts: DataFrame, max_bytes: int
) -> DataFrame:
    """Sample excerpts to fill ``max_bytes`` per language, dropping most texts during the scan."""
    max_excerpts = 2 * -(-max_bytes // _EXCERPT_CHARS)
    is_candidate = (
        F.col("draw") / float(1 << 63) * F.col("texts") <= 2 * max_excerpts + 32
    )
    start = F.col("draw") % F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.substring("text", start.cast("int") + 1, _EXCERPT_CHARS).alias(
        "excerpt"
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "excerpt")
    )
    return (
        join_lookup(texts, text_counts, ["lang"])
        .filter(is_candidate)
        .select("lang", "draw", excerpt)
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_excerpts)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "excerpt")))["excerpt"])
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Reduce each text to lowercase words, with a single space before, between and after them."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return normalize_texts(
        pc.binary_join_element_wise(space, texts, space, separator), r"\pL\pM"
    )


def _predict_languages(
    texts: pa.Array, languages: list[str], automata: list[SuffixAutomaton]
) -> pa.Array:
    lang_indices = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        normalized = _normalize_texts(texts)
        phrase_bits = np.array([automaton.phrase_bits for automaton in automata])
        costs = count_phrases(normalized, automata) * (phrase_bits / phrase_bits.max())
        best_indices = costs.argmin(axis=1)
        probs = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.where(has_letter, best_indices, lang_indices)
        scores = np.where(
            has_letter,
            probs * _byte_coverage(normalized, automata, best_indices),
            scores,
        )
    predictions = pa.array([*languages, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def _byte_coverage(
    texts: pa.Array, automata: list[SuffixAutomaton], lang_indices: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's non-space bytes seen in its selected language's sample."""
    is_known = np.stack(
        [np.bincount(automaton.labels, minlength=256) > 0 for automaton in automata]
    )
    flat_indices = np.repeat(
        256 * np.arange(len(texts)), byte_lengths(texts)
    ) + utf8_bytes(texts)
    counts = np.bincount(flat_indices, minlength=256 * len(texts)).reshape(-1, 256)
    counts[:, ord(" ")] = 0
    return (counts * is_known[lang_indices]).sum(axis=1) / np.maximum(
        counts.sum(axis=1), 1
    )


def _build_suffix_edges(sample: bytes) -> list[dict[int, int]]:
    """Build the outgoing edges of each state, with the root at index 0 (Blumer et al., 1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][byte]
        if depths[target] == depths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(edges)
        edges.append(dict(edges[target]))
        suffix_links.append(suffix_links[target])
        depths.append(depths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state].get(byte) == target:
            edges[state][byte] = clone
            state = suffix_links[state]
    return edges
