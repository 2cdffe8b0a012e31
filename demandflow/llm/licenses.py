"""Detect licence names, notices and texts in documents, even when reflowed, filled in or edited.

Each document's words are streamed through a suffix automaton built from all templates. Sufficiently long
matches against the same template are chained if they are in order and close together. A chain that covers
enough of its template is reported as a span.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from demandflow.llm.license_texts import TEMPLATES, Template
from demandflow.llm.suffix_automaton import Match, SuffixAutomaton
from demandflow.llm.texts import TokenizedTexts, split_words, make_text_udf

# All ASCII characters except digits and lower-case letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RESULT_SCHEMA = """
    n_words long, score double,
    licenses array<struct<first_word: long, n_words: long, label: string, name: string, coverage: double>>"""
_SPAN_ARROW_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "label": pa.utf8(),
        "name": pa.utf8(),
        "coverage": pa.float64(),
    }
)


class _MatchChain(NamedTuple):
    """Chained matches that span document words ``[start, stop)`` and cover ``n_covered`` words of one template."""

    n_covered: int
    start: int
    stop: int
    template: int


class LicenseScanner:
    """Scan texts for a set of licence templates.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words in both the document
    and the template. Text templates need a coverage of at least ``min_coverage``; names must match in full.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_match: int = 3,
        max_gap: int = 30,
        min_coverage: float = 0.7,
    ) -> None:
        self._templates = list(templates)
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = _words(
            pa.array([template.wording for template in templates], pa.large_string())
        )
        self._vocabulary = words.vocabulary
        sequences = [
            words.index[start:stop].tolist() for start, stop in pairwise(words.offsets)
        ]
        if min_match < 1 or not all(sequences):
            raise ValueError("A match and each template need at least one word")
        self._sizes = [len(sequence) for sequence in sequences]
        self._names = [
            (
                " ".join(self._vocabulary.take(sequence).to_pylist())
                if template.kind == "name"
                else None
            )
            for template, sequence in zip(templates, sequences)
        ]
        self._automaton = SuffixAutomaton(sequences, min_match)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.index]
        )
        scores, spans = [], []
        for start, stop in pairwise(words.offsets):
            chains = list(self._chains(tokens[start:stop]))
            scores.append(max(map(self._coverage, chains), default=0.0))
            spans.append([self._span(chain) for chain in self._reported(chains)])
        columns = [
            np.diff(words.offsets),
            pa.array(scores, pa.float64()),
            pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "score", "licenses"])

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.n_covered / self._sizes[chain.template]

    def _span(self, chain: _MatchChain) -> tuple:
        label = self._templates[chain.template].label
        name = self._names[chain.template]
        return chain.start, chain.stop - chain.start, label, name, self._coverage(chain)

    def _matches(self, tokens: np.ndarray) -> Iterator[Match]:
        """Yield the maximal matches against all templates.

        Out-of-vocabulary words reset the automaton, so only sufficiently long runs between them are scanned.
        """
        resets = np.concatenate([[-1], np.flatnonzero(tokens < 0), [len(tokens)]])
        runs = np.flatnonzero(np.diff(resets) > self._automaton.shortest_match)
        for start, stop in zip((resets[runs] + 1).tolist(), resets[runs + 1].tolist()):
            yield from self._automaton.maximal_matches(
                tokens[start:stop].tolist(), start
            )

    def _chains(self, tokens: np.ndarray) -> Iterator[_MatchChain]:
        """Yield a chain for each full name match, and the best chain ending at each text match."""
        matches_by_template = defaultdict(list)
        for match in self._matches(tokens):
            if self._names[match.source] is None:
                matches_by_template[match.source].append(match)
            elif match.length == self._sizes[match.source]:
                yield _MatchChain(
                    match.length, match.start, match.start + match.length, match.source
                )
        for matches in matches_by_template.values():
            yield from _chain_matches(matches, self._max_gap)

    def _reported(self, chains: list[_MatchChain]) -> list[_MatchChain]:
        """Return all name chains and the text chains that meet the coverage threshold.

        Where text chains mostly overlap, as with two versions of a notice, only the best match is kept.
        """
        name_chains = [chain for chain in chains if self._names[chain.template]]
        text_chains = [chain for chain in chains if not self._names[chain.template]]
        text_chains = [
            chain
            for chain in text_chains
            if self._coverage(chain) >= self._min_coverage
        ]
        selected = []
        is_covered = np.zeros(
            max((chain.stop for chain in text_chains), default=0), bool
        )
        for chain in sorted(
            text_chains,
            key=lambda c: (self._sizes[c.template] - 2 * c.n_covered, c[1:]),
        ):
            if is_covered[chain.start : chain.stop].mean() < 0.5:
                is_covered[chain.start : chain.stop] = True
                selected.append(chain)
        return sorted(name_chains + selected, key=lambda c: c[1:])


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Scan each row's full text without a shuffle, adding ``n_words``, ``score`` and ``licenses``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, and are indexed
    from 0. ``licenses`` lists spans ``(first_word, n_words, label, name, coverage)`` in text order. ``name`` is
    the matched phrase, or null for a licence text; ties between texts go to the earlier template. ``score`` is
    the highest coverage of any template, even if below the reporting threshold. A null or empty text has no
    words, no spans and score 0.
    """
    result = make_text_udf(scanner or LicenseScanner(), _RESULT_SCHEMA)("text")
    return documents.withColumns(
        {name: result[name] for name in ("n_words", "score", "licenses")}
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, _SEPARATOR_PATTERN, "ascii_lower")


def _chain_matches(matches: list[Match], max_gap: int) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match. ``matches`` must be sorted by end position."""
    chains: list[_MatchChain] = []
    for match in matches:
        best = _MatchChain(
            match.length, match.start, match.start + match.length, match.source
        )
        for prev_index in range(
            bisect_left(chains, match.start - max_gap, key=lambda c: c.stop),
            len(chains),
        ):
            chain = chains[prev_index]
            prev_match = matches[prev_index]
            gaps = (
                match.start - chain.stop,
                match.source_start - prev_match.source_start - prev_match.length,
            )
            n_added = match.length + min(0, *gaps)
            if n_added > 0 and max(gaps) <= max_gap:
                best = max(
                    best,
                    chain._replace(n_covered=chain.n_covered + n_added, stop=best.stop),
                )
        chains.append(best)
    return chains
