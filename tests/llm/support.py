"""Synthetic text and pure-Python reference implementations for the corpus tests."""

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BEGIN, END = "<BEGIN>", "<END>"

# Synthetic edge cases: nulls, blanks, unusual whitespace, cased non-ASCII letters and duplicates.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "ÄPFEL äpfel END end\x1cx \U0001f600 a\x00b"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (9006, "another text under that id"),
    (None, "no id at all"),
    (-5, "  leading and trailing  "),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of leading column values."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    columns = [
        "row",
        "_all",
        "count",
        "key",
        "lines",
        "path",
        "rank",
        "first",
        "a.b",
        *extra_columns,
    ]
    return df.withColumns(dict.fromkeys(columns, F.lit("extra")))


def generate_text(
    rng: random.Random, length: int, vocabulary: int = 300, prefix: str = "w"
) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    ranks = range(1, vocabulary + 1)
    sampled_ranks = rng.choices(ranks, [1 / rank for rank in ranks], k=length)
    return " ".join(f"{prefix}{rank}" for rank in sampled_ranks)


def words(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by their first value, nulls first."""
    return row[0] is not None, row[0] or 0, *row[1:]


def reference_find_secrets(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    """Find known secret patterns, sorted by start then kind; assignments use the span of ``group``."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.I | re.A)
    candidates = [("assign", *m.span(group), 6) for m in assignments if len(m[2]) >= 6]
    candidates += [
        ("access", *m.span(), 20) for m in re.finditer("AKIA[A-Z0-9]+", text)
    ]
    candidates += [("hex", *m.span(), 24) for m in re.finditer("[0-9a-f]+", text)]
    spans = [
        (kind, start, end)
        for kind, start, end, min_length in candidates
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_repair(turns: Iterable[tuple]) -> tuple[tuple, tuple]:
    """Repair (turn, role, text) rows by best-first search over edits; return the report and chat."""
    rows = sorted(
        [(turn, role or "", text or "") for turn, role, text in turns], key=by_id
    )
    messages = [row[1:] for row in rows]
    defect_codes = []
    for index, (role, text) in enumerate(messages):
        content = text.rstrip(" \t\n\x0b\x0c\r")
        checks = (
            not content,
            (role, text) in messages[:index],
            not content.endswith(tuple(".!?")),
            True,
        )
        defect_codes.append(checks.index(True))
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, best_by_state = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, index, last_role, chat = heappop(queue)
        if index == len(rows) and last_role in ("", "a"):
            break
        # On a cost tie, keep audits that have the best audit as a prefix: they may still sort first.
        best_cost, best_audit = best_by_state.setdefault(
            (index, last_role), (cost, audit)
        )
        if cost > best_cost or not audit.startswith(best_audit):
            continue
        candidates = [(2, "I", 0, (role, "")) for role in ("user", "assistant")]
        if index < len(rows):
            heappush(queue, (cost + 3, f"{audit}D", index + 1, last_role, chat))
            if defect_codes[index] >= 2:
                penalty, text = defect_codes[index] == 2, messages[index][1]
                candidates += [
                    (2 + penalty, "R", 1, (role, text))
                    for role in ("user", "assistant")
                ]
                candidates += [(penalty, "K", 1, messages[index])]
        for edit_cost, edit, step, (role, text) in candidates:
            if role and role[0] in transitions[last_role]:
                extended_chat = (*chat, (role, text))
                heappush(
                    queue,
                    (
                        cost + edit_cost,
                        audit + edit,
                        index + step,
                        role[0],
                        extended_chat,
                    ),
                )
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    digest = sha256("\n".join(map(":".join, chat)).encode()).hexdigest()
    return (
        gaps,
        *map(defect_codes.count, range(3)),
        invalid_transitions,
        cost,
        audit,
        digest,
    ), chat


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        raw_counts: Counter = Counter()
        for text in texts:
            for ngram in self._events(text):
                raw_counts.update(ngram[start:] for start in range(len(ngram)))
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.successors: dict[tuple, dict[str, int]] = defaultdict(dict)
        counts_of_counts: dict[int, Counter] = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == BEGIN
                else continuation_counts[ngram]
            )
            self.successors[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            length: self._discounts(n) for length, n in counts_of_counts.items()
        }

    def probability(self, ngram: tuple) -> float:
        """Return the probability of the n-gram's last word given its context."""
        lower_order_prob = (
            self.probability(ngram[1:])
            if ngram[1:]
            else 1 / (len(self.successors[()]) + 1)
        )
        counts = self.successors.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discount[min(successor_count, 3)] for successor_count in counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def score(self, text: str | None) -> float:
        """Return the log10 probability of a text."""
        return sum(math.log10(self.probability(ngram)) for ngram in self._events(text))

    def _events(self, text: str | None) -> list[tuple]:
        tokens = (BEGIN, *words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]
