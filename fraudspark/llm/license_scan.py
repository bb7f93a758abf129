"""Find licence text with a generalised suffix automaton.

The automaton holds every run of words of all templates.  Reading a text once,
it knows at each word the longest run ending there that some template
contains (the matching statistics).  Long runs of the same template that lie
close together are chained, so a notice with an altered word or an inserted
name still gives one span, with the share of the template that it covers.

Each task builds the automaton from the templates, a few hundred words, and
streams its texts through it; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fraudspark.llm.columns import add_from_texts, read
from fraudspark.llm.license_templates import NOTICES, PHRASES

#: Letters, digits and any character beyond ASCII, in lower-case UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Shortest run of words that counts towards a span.
LEAST_RUN = 5
#: Most foreign words between two runs of one span.
WIDEST_GAP = 8
#: Least share of a template that a span must cover.
LEAST_COVER = 0.5


def words_of(text: bytes) -> list[bytes]:
    """Words of a text with A-Z in lower case; other letters stay as they are."""
    return WORD.findall(text.lower())


class Span(NamedTuple):
    label: str
    start: int
    end: int
    #: Share of the template's words that the span matches in order.
    covered: float


class LicenseAutomaton:
    """Suffix automaton over several word sequences.

    A state stands for runs of words that end at the same places; ``longest``
    is its longest run and ``link`` leads to the state of the longest suffix
    that occurs in more places.
    """

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, tuple[str, ...]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        #: Of each state, a template and the place in it where the run ends.
        self.found_in: list[tuple[int, int]] = [(-1, -1)]
        self.templates: list[tuple[str, int]] = []
        for label, texts in notices.items():
            for notice in texts:
                self._add(label, words_of(notice.encode()))
        for label, phrase in phrases.items():
            self._add(label, words_of(phrase.encode()))
        of_phrase: dict[int, list[tuple[str, int]]] = {}
        for label, phrase in phrases.items():
            words, state = words_of(phrase.encode()), 0
            for word in words:
                state = self.next[state][word]
            of_phrase.setdefault(state, []).append((label, len(words)))
        #: Of each state, the phrases that its runs end with if long enough.
        self.phrases: list[tuple[tuple[str, int], ...]] = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.phrases[state] = (*of_phrase.get(state, ()), *self.phrases[self.link[state]])

    def _add(self, label: str, words: list[bytes]) -> None:
        template, last = len(self.templates), 0
        self.templates.append((label, len(words)))
        for place, word in enumerate(words):
            last = self._extend(last, word, (template, place))

    def _state(self, moves: dict[bytes, int], link: int, longest: int,
               found_in: tuple[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.longest.append(longest)
        self.found_in.append(found_in)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of the run ``before`` + ``word`` and no longer ones."""
        target = self.next[before][word]
        if self.longest[target] == self.longest[before] + 1:
            return target
        shorter = self._state(dict(self.next[target]), self.link[target],
                              self.longest[before] + 1, self.found_in[target])
        self.link[target] = shorter
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def _extend(self, last: int, word: bytes, found_in: tuple[int, int]) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.longest[last] + 1, found_in)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """The matching statistics: for each place where a run of a template
        ends, the place, the state and the length of the longest such run."""
        known, moves, link, longest = self.next[0], self.next, self.link, self.longest
        state = length = 0
        for place, word in enumerate(words):
            if word not in known:  # the word is in no template
                state = length = 0
                continue
            while word not in moves[state]:
                state = link[state]
                length = longest[state]
            state = moves[state][word]
            length += 1
            yield place, state, length

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[Span]]:
        """Phrases as (label, first word), and covered template spans."""
        phrases: list[tuple[str, int]] = []
        runs: list[tuple[int, int, int, int]] = []  # template, its place, end, length
        for place, state, length in self.matches(words):
            phrases += [(label, place - size + 1) for label, size in self.phrases[state]
                        if size <= length]
            if length >= LEAST_RUN:
                template, at = self.found_in[state]
                if runs and runs[-1][2] == place - 1 and runs[-1][3] == length - 1:
                    runs.pop()  # the same run, one word longer
                runs.append((template, at, place, length))
        return phrases, self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int, int]]) -> list[Span]:
        """Join runs of one template in order with small gaps between them."""
        spans: list[Span] = []
        chain: tuple[int, int, int, int, int] | None = None  # template, place, start, end, words
        for template, at, end, length in [*runs, (-1, 0, 0, 0)]:
            start = end - length + 1
            if chain and template == chain[0] and at > chain[1] and \
                    start - chain[3] <= WIDEST_GAP + 1:
                new_words = min(length, end - chain[3], at - chain[1])
                chain = (template, at, chain[2], end, chain[4] + new_words)
                continue
            if chain:
                label, size = self.templates[chain[0]]
                covered = min(1.0, chain[4] / size)
                if covered >= LEAST_COVER:
                    spans.append(Span(label, chain[2], chain[3], covered))
            chain = (template, at, start, end, length)
        return spans


ADDED = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
         "labels string, score double, "
         "spans array<struct<label: string, start: int, end: int, covered: double>>")


def scan_licenses(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                  phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all) and the licences found.

    Adds ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` of the phrases that name a licence (places count words
    from 0; NULL without any); ``spans`` of notices; ``labels`` of both; and
    ``score``, 1 where a phrase names the licence, else the largest covered
    share of a notice.  A NULL text counts as empty and has no words.
    """
    def start():
        automaton = LicenseAutomaton(phrases, notices)

        def scan(text: bytes) -> tuple:
            words = words_of(text)
            named, spans = automaton.scan(words)
            places = [place for _, place in named]
            base = {label for label, _ in named}
            return (len(words), len(named), min(places, default=None), max(places, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | {s.label for s in spans})),
                    1.0 if named else max((s.covered for s in spans), default=0.0),
                    [s._asdict() for s in spans])

        return scan

    return add_from_texts(docs, text_col, ADDED, start, keep)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read(spark, data_dir, "documents"), keep=["doc_id"])
