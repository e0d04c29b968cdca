"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, payment cards and
phone numbers. The random field finds what is written otherwise, such as phone
numbers without a country code. It scores whole candidate spans by their form
(digits, groups, separators, neighbours) and picks boundaries and kinds
together, over the whole text. Tokens are runs of digits, runs of letters and single
other characters. An entity has at most ``MAX_TOKENS`` of them, enough for 19 digits
written apart, so decoding is linear in the text; and it needs an @ or ``MIN_DIGITS`` digits.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 40
MIN_DIGITS = 7

# No pattern is tried again inside a run of characters where it has failed, so time
# grows with the length of a text, also where it holds no space for a million characters.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")
_ENOUGH = re.compile(r"(?:[0-9][^0-9]*+){%d}" % MIN_DIGITS)
_INNER = " -.)/:,"
_PART = 1 << 16
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _accepted(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    if kind in ("card", "phone"):
        digits = "".join(_DIGIT.findall(text))
        return 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and luhn(digits)
    return True


def email_spans(text: str) -> Iterator[Span]:
    """Runs of letters, digits and ``._%+-`` before an @ that a host name with a dot follows."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield "email", start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then start; kinds may overlap."""
    kinds = PATTERNS if _DIGIT.search(text) else ()
    numbers = [(k, *m.span()) for k in kinds for m in PATTERNS[k].finditer(text) if _accepted(k, m[0])]
    return [*email_spans(text), *numbers]


def _tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The first code point of each token, and all token boundaries."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    digit = (codes >= 48) & (codes <= 57)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    new = np.ones(len(codes) + 1, bool)
    new[1:-1] = ~((digit[1:] & digit[:-1]) | (letter[1:] & letter[:-1]))
    cuts = np.flatnonzero(new)
    return codes[cuts[:-1]], cuts


def _character_kinds(heads: np.ndarray) -> np.ndarray:
    """Per code point: letter or digit; letter; sign that personal data rarely holds."""
    each, back = np.unique(heads, return_inverse=True)
    chars = list(map(chr, each.tolist()))
    kinds = [(c.isalnum(), c.isalpha(), not (c.isalnum() or c.isspace() or c in "_@.+()-")) for c in chars]
    return np.array(kinds, bool).reshape(-1, 3)[back].T


def _of(heads: np.ndarray, signs: str) -> np.ndarray:
    return np.isin(heads, [ord(c) for c in signs])


def candidates(text: str, taken: Iterable[Span] = ()) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every span of ``text`` that could be an entity: first character, end and form.

    That is each span of up to ``MAX_TOKENS`` tokens, anywhere in the text, with an @ or
    ``MIN_DIGITS`` digits that starts and ends like one and overlaps none of ``taken``.
    The form holds a number for each feature of the span and its neighbours. Parts
    come in the order of their ends, so that long texts need little memory.
    """
    every, bounds = _tokens(text)
    held = np.zeros(len(every) + 1, np.int64)
    for _, a, b in taken:
        held[np.searchsorted(bounds, a, "right") - 1] += 1
        held[np.searchsorted(bounds, b)] -= 1
    held = np.cumsum(held[:-1]) > 0
    for at in range(0, len(every), _PART):
        # With the tokens before the part in which its first spans start, and neighbours.
        low, high = max(0, at - MAX_TOKENS - 1), min(len(every), at + _PART + 2)
        yield from _part(text, every[low:high], bounds[low : high + 1], held[low:high], at - low, min(len(every), at + _PART) - low)


def _part(
    text: str, heads: np.ndarray, cuts: np.ndarray, held: np.ndarray, begin: int, stop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The candidates whose last token is one of ``begin`` to ``stop``."""
    size = np.diff(cuts)
    digit = (heads >= 48) & (heads <= 57)
    ats = heads == 64
    seen = np.concatenate([[0], np.cumsum(digit * size + ats * MIN_DIGITS)])
    ends = np.arange(begin + 1, stop + 1)
    ends = ends[seen[ends] - seen[np.maximum(ends - MAX_TOKENS, 0)] >= MIN_DIGITS]
    if not len(ends):
        return
    alnum, alpha, rare = _character_kinds(heads)
    other = ~digit & ~(((heads | 32) >= 97) & ((heads | 32) <= 122))
    three = np.zeros(len(heads), bool)
    three[:-2] = other[:-2] & other[1:-1] & other[2:]
    flags = [digit * size, digit, digit & (size > 4), digit & (size > 8), digit & (size == 1), ats, alpha, rare, held]
    flags += [heads == ord(c) for c in _INNER]
    sums = np.zeros((len(flags) + 1, len(heads) + 1), np.int64)
    np.cumsum(np.stack([*flags, three]), axis=1, out=sums[:, 1:])
    opens = alnum | _of(heads, "+(")
    dots = sums[9 + _INNER.index(".")]
    # The first @ from each token on, and the first token after it that is no dot.
    next_at = np.append(np.flatnonzero(ats), len(heads))
    no_dot = np.append(np.flatnonzero(heads != 46), len(heads))
    # Sums of the digits for check digits: those at even places doubled, or those at odd ones.
    chars = np.frombuffer(text[cuts[0] : cuts[-1]].encode("utf-32-le", "surrogatepass"), "<u4")
    values = chars[(chars >= 48) & (chars <= 57)].astype(np.int64) - 48
    twice, even = 2 * values - 9 * (values > 4), np.arange(len(values)) % 2 == 0
    checks = np.zeros((2, len(values) + 1), np.int64)
    np.cumsum([np.where(even, twice, values), np.where(even, values, twice)], axis=1, out=checks[:, 1:])
    edge = np.zeros(1, bool)
    word, lead, trail = (np.concatenate([edge, f, edge, edge]) for f in (alnum, _of(heads, "+(@.-/:_"), _of(heads, "@-/:_")))
    ends = ends[alnum[ends - 1]]
    for some in np.array_split(ends, len(ends) // 4096 + 1):
        first = some[:, None] - np.arange(MAX_TOKENS, 0, -1)
        ok = first >= 0
        first = np.maximum(first, 0)
        ok &= opens[first] & (seen[some][:, None] - seen[first] >= MIN_DIGITS)
        a, b = first[ok], np.broadcast_to(some[:, None], ok.shape)[ok]
        free = sums[8, b] == sums[8, a]
        a, b = a[free], b[free]
        n, groups, over4, over8, single, at, letters, odd, _, *inner, _ = sums[:, b] - sums[:, a]
        sign = next_at[np.searchsorted(next_at, a)]
        host = no_dot[np.minimum(np.searchsorted(no_dot, sign + 1), len(no_dot) - 1)]
        i, j = sums[0, a], sums[0, b]
        right = (checks[j % 2, j] - checks[j % 2, i]) % 10 == 0
        start, after = heads[a], np.append(heads, [0, 0])[b]
        yield cuts[a], cuts[b], np.stack(
            [
                np.ones(len(a)), n < MIN_DIGITS, (n >= 7) & (n <= 9), (n >= 10) & (n <= 12), (n >= 13) & (n <= 15),
                (n >= 16) & (n <= 19), n > 19, (n >= 16) & (n <= 19) & right, at == 1,
                (sign < b) & (dots[b] > dots[np.minimum(host, b)]), letters > 0, start == 43, start == 40, alnum[a],
                *(c > 0 for c in inner), odd > 0, groups == 1, groups == 2, groups == 3, groups == 4, groups > 4,
                over4 > 0, over8 > 0, sums[-1, np.maximum(b - 2, a)] > sums[-1, a], word[a], word[b + 1], lead[a], trail[b + 1],
                (groups == 0) | (single > 0), (after == 46) & word[b + 2],
            ],
            axis=1,
        ).astype(np.float32)


def decode(text: str, weights: np.ndarray, taken: Iterable[Span] = ()) -> list[Span]:
    """Best-scoring division of ``text`` into entities, outside ``taken``, and single other tokens."""
    # Other tokens score nothing, so only spans that score more can be part of the best division.
    ends, best, back = [0], [0.0], [None]
    weights = weights.astype(np.float32)
    for first, end, form in candidates(text, taken):
        scores = np.einsum("if,kf->ik", form, weights)  # in this thread: tasks share the machine's cores
        kind = scores.argmax(axis=1)
        top = scores[np.arange(len(kind)), kind]
        use = top > 0
        for a, b, k, value in zip(first[use].tolist(), end[use].tolist(), kind[use].tolist(), top[use].tolist(), strict=True):
            before = bisect_right(ends, a) - 1
            if best[before] + value > best[-1]:
                if ends[-1] < b:
                    ends.append(b)
                    best.append(0.0)
                    back.append(None)
                best[-1], back[-1] = best[before] + value, (KINDS[k], a, b, before)
    spans, at = [], len(ends) - 1
    while back[at]:
        *span, at = back[at]
        spans.append(tuple(span))
    return spans[::-1]


def _gradient(text: str, truth: set[Span], weights: np.ndarray) -> np.ndarray:
    """Gradient of the log likelihood of the true division: its features less the expected ones."""
    parts = list(candidates(text))
    if not parts:
        return np.zeros_like(weights)
    first, end, form = map(np.concatenate, zip(*parts, strict=True))
    scores = form @ weights.T
    places = _tokens(text)[1]
    a, b = np.searchsorted(places, first), np.searchsorted(places, end)
    n = len(places)
    own = np.searchsorted(b, np.arange(n + 1))
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(n, -np.inf), np.full(n, -np.inf)
    ahead[0] = behind[-1] = 0
    for e in range(1, n):
        held = slice(own[e], own[e + 1])
        ahead[e] = np.logaddexp.reduce(np.append(ahead[a[held]] + total[held], ahead[e - 1]))
    for e in range(n - 1, 0, -1):
        behind[e - 1] = np.logaddexp(behind[e - 1], behind[e])
        for i in range(own[e], own[e + 1]):
            behind[a[i]] = np.logaddexp(behind[a[i]], behind[e] + total[i])
    expected = np.exp(ahead[a][:, None] + scores + behind[b][:, None] - ahead[-1])
    true = np.zeros_like(expected)
    for kind, start, stop in truth:
        true[(first == start) & (end == stop), KINDS.index(kind)] = 1
    return (true - expected).T @ form


def _examples(count: int, rng: np.random.Generator) -> Iterator[tuple[str, set[Span]]]:
    """Made-up snippets with their entities: usual and unusual spellings, and other numbers."""

    def number(low: int, high: int | None = None) -> str:
        return "".join(map(str, rng.integers(0, 10, rng.integers(low, (high or low) + 1))))

    def pick(*items: str) -> str:
        return items[rng.integers(len(items))]

    def word() -> str:
        return "".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(2, 9)))

    def phone() -> str:
        gap = pick("-", " ", ".")
        lead = pick(f"+{number(1, 3)}{pick(' ', '-')}", f"+{number(1, 2)} ", "", "")
        return lead + pick(f"({number(3)}) ", number(3) + gap) + number(3) + gap + number(4)

    def card() -> str:
        body = number(15)
        digits = next(body + c for c in "0123456789" if luhn(body + c))
        return pick("", " ", "-", ".").join(re.findall("....", digits))

    def other() -> str:
        date = pick("-", "/", ".").join([f"20{number(2)}", number(2), number(2)])
        stamp = f"{date}T{number(2)}:{number(2)}:{number(2)}"
        secret = "".join(rng.choice(list("0123456789abcdef"), 40))
        range_ = f"{number(4)}-{number(4)}"
        sums = pick(" ", ",").join(number(3) for _ in range(rng.integers(3, 6)))
        return pick(date, stamp, secret, range_, sums, number(7, 24), f"{number(1)}.{number(1)}.{number(4, 6)}",
                    f"{word()}{number(7, 12)}", f"@{word()}{number(2)}", f"{number(3)}.{number(4, 8)}", f"{number(5, 6)} {number(5, 6)}")

    for _ in range(count):
        kind = pick(*KINDS, "other", "other", "other", "other")
        body = {
            "email": lambda: f"{word()}{pick('.', '_', '')}{number(0, 2)}@{word()}{number(0, 1)}.{pick('com', 'example.org', 'net')}",
            "ip": lambda: ".".join(str(rng.integers(0, 256)) for _ in range(4)) + f":{number(2, 4)}",
            "card": card, "phone": phone, "other": other,
        }[kind]()
        size = body.index(":") if kind == "ip" else len(body)
        lead = pick("", "", f"{word()} ", f"{number(1, 4)} ", "(", '"')
        text = lead + body + pick("", "", ".", ",", f" {word()}", f" {number(1, 4)}", '"', ")")
        has = kind != "other" and ("@" in body or len(_DIGIT.findall(body[:size])) >= MIN_DIGITS)
        yield text, {(kind, len(lead), len(lead) + size)} if has else set()


@lru_cache(maxsize=1)
def fit_field(examples: int = 1200, epochs: int = 5, seed: int = 11) -> np.ndarray:
    """Weights by kind and feature, by stochastic gradient ascent on made-up snippets."""
    rng = np.random.default_rng(seed)
    known = list(_examples(examples, rng))
    weights = np.zeros((len(KINDS), next(candidates("0" * MIN_DIGITS))[2].shape[1]))
    squares = np.full_like(weights, 1e-2)
    for _ in range(epochs):
        for i in rng.permutation(len(known)):
            step = _gradient(*known[i], weights) - 1e-4 * weights
            squares += step**2
            weights += 0.3 * step / np.sqrt(squares)
    return weights


def private_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and the field's spans that touch none of them."""
    base = pattern_spans(text)
    return base, decode(text, weights, base) if "@" in text or _ENOUGH.search(text) else []


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def find_private(docs: DataFrame) -> DataFrame:
    """Personal data per row of ``docs`` (``doc_id`` bigint, ``text``).

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    pattern spans; ``base_sha256`` of their list; and ``spans``, the list of all
    spans as ``kind:start:end`` in code points, end exclusive. A null or empty
    text has none.
    """
    weights = fit_field()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, added = private_spans(text.as_py() or "", weights)
                counts = [sum(s[0] == k for s in base) for k in KINDS]
                rows.append([*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + added)])
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names)

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, like ``[email]``.

    Overlapping spans become one mark. Null texts stay null.
    """
    weights = fit_field()

    def cleaned(value: str | None) -> str | None:
        if not value:
            return value
        out, at = [], 0
        for kind, a, b in sorted((s for part in private_spans(value, weights) for s in part), key=lambda s: s[1:]):
            if a >= at:
                out += [value[at:a], f"[{kind}]"]
            at = max(at, b)
        return "".join([*out, value[at:]])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.array([cleaned(t.as_py()) for t in batch[text]], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text), text, new)

    return docs.mapInArrow(rows, docs.schema)
