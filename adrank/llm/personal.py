"""Personal data: plain patterns, widened by a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms.  Around other words with digits or an at sign, a semi-Markov model
scores whole candidate spans of a few words (their digits, separators and checks, not
single words) and a dynamic programme picks the best segmentation, boundaries and kinds
together.  The model learns from the patterns' own matches and from copies of them in
which a telling mark was rewritten, such as a phone number without its plus sign.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.batches import class_sample, keep, with_text_columns

KINDS = ("email", "ip", "card", "phone")
# A run of digits is entered at its start only, which keeps long ones linear.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DIGIT = re.compile(r"[0-9]")
MARK = re.compile(r"[0-9@]\S*|(?<!\S)(?:at|dot)(?!\S)")
LONGEST = 7  # words in a span
CONTEXT = 2  # plain words kept on each side of marked ones


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def octets(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def valid(kind: str, text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return octets(text)
    digits = "".join(DIGIT.findall(text))
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def emails(text: str):
    """Matches of the e-mail pattern, looked for around at signs only."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]) and text[start - 1] != "\n":
            start -= 1
        match = PATTERNS["email"].match(text, start) if start < at else None
        if match:
            yield match
            done = match.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Plain matches as (kind, start, end), by kind and then start."""
    out = [("email", m.start(), m.end()) for m in emails(text)]
    if DIGIT.search(text):
        for kind in KINDS[1:]:
            out += [(kind, m.start(), m.end()) for m in PATTERNS[kind].finditer(text) if valid(kind, m[0])]
    return out


def stretches(text: str, known: list[tuple[str, int, int]]) -> list[list[tuple[int, int]]]:
    """Runs of words (start, end) around marked words that no known span covers."""
    covered = sorted((start, end) for _, start, end in known)
    out: list[list[tuple[int, int]]] = []
    nth, reach = 0, 0
    for mark in MARK.finditer(text):
        while nth < len(covered) and covered[nth][1] <= mark.start():
            nth += 1
        if mark.start() < reach or nth < len(covered) and covered[nth][0] <= mark.start():
            continue
        start = mark.start()
        for _ in range(CONTEXT + 1):
            # Never behind the last stretch, so that all searches together stay linear.
            start = max(text.rfind(space, reach, max(reach, start - 1)) for space in " \n") + 1 or reach
            if start <= reach:
                break
        words, quiet = [], 0
        for word in re.compile(r"\S+").finditer(text, start):
            words.append(word.span())
            quiet = 0 if MARK.search(word[0]) else quiet + 1
            if word.end() > mark.start() and quiet > CONTEXT:
                break
        out.append(words)
        reach = words[-1][1]
    return out


FEATURES = ("one", "words 1", "words 2-3", "words 4+", "no digit", "digits 1-6", "digits 7-8", "digits 9-12",
            "digits 13-19", "digits 20+", "letters", "only number signs", "plus first", "brackets", "at sign",
            "spelled at", "spelled dot", "dots 3", "octets", "luhn", "equals or quote", "ends in letters", "address form")
SPELLED = re.compile(r"[\w.%+-]+ ?(?:@| at | ?[\[(]at[\])] ?) ?[\w-]+(?:(?: dot | ?[\[(]dot[\])] ?|\.)[\w-]+)+")
NUMBER = re.compile(r"[+0-9][0-9 ().-]*")


def features(span: str) -> np.ndarray:
    """What a whole candidate span looks like, one value per entry of FEATURES."""
    span = span.strip(".,;:!?")
    digits = "".join(DIGIT.findall(span))
    n, words, letters = len(digits), span.count(" ") + 1, any(map(str.isalpha, span))
    padded = f" {span} "
    return np.array([
        1, words == 1, 2 <= words <= 3, words > 3, n == 0, 0 < n < 7, 7 <= n < 9, 9 <= n < 13, 13 <= n < 20, n > 19,
        letters, bool(NUMBER.fullmatch(span)), span[:1] == "+", "(" in span, "@" in span, " at " in padded,
        " dot " in padded, span.count(".") == 3, bool(re.fullmatch(r"\d+(?:\.\d+){3}", span)) and octets(span),
        13 <= n < 20 and luhn(digits), any(c in span for c in "=\"'"), span[-1:].isalpha(),
        bool(SPELLED.fullmatch(span))], float)


@dataclass(frozen=True)
class SpanModel:
    weights: np.ndarray  # FEATURES x (outside, then KINDS)

    def scores(self, words: list[str]) -> np.ndarray:
        """Score of every span by end, length and kind; outside spans are single words."""
        out = np.full((len(words), LONGEST, 1 + len(KINDS)), -np.inf)
        for end in range(len(words)):
            for length in range(1, min(LONGEST, end + 1) + 1):
                out[end, length - 1] = features(" ".join(words[end + 1 - length:end + 1])) @ self.weights
        out[:, 1:, 0] = -np.inf
        return out

    def best(self, words: list[str]) -> list[tuple[int, int, str]]:
        """The best segmentation's spans as (first word, last word, kind)."""
        scores, total, back = self.scores(words), np.zeros(len(words) + 1), []
        for end in range(len(words)):
            before = total[max(0, end + 1 - LONGEST):end + 1][::-1]
            own = scores[end, :len(before)] + before[:, None]
            back.append(divmod(int(own.argmax()), own.shape[1]))
            total[end + 1] = own.max()
        out, end = [], len(words) - 1
        while end >= 0:
            length, kind = back[end]
            if kind:
                out.append((end - length, end, KINDS[kind - 1]))
            end -= length + 1
        return out[::-1]


def rewritten(kind: str, span: str) -> str:
    """A found span without the mark by which its pattern knows it."""
    if kind == "email":
        name, _, host = span.partition("@")
        return f"{name} at {host.replace('.', ' dot ')}"
    if kind == "phone":
        return re.sub(r"^\+\d{1,3}[ .-]?(?=\D*\d{3})", "", span)
    return span


def examples(text: str) -> list[tuple[list[str], list[tuple[int, int, int]]]]:
    """Training sequences: words around each plain match, as found and rewritten, and
    marked words that are no personal data, with their true spans."""
    known, out = base_spans(text), []
    for kind, start, end in known:
        left, right = text[max(0, start - 60):start].split()[-3:], text[end:end + 60].split()[:3]
        if text[end:end + 1].strip() or text[start - 1:start].strip():
            continue
        for form in {text[start:end], rewritten(kind, text[start:end])}:
            own = form.split()
            if len(own) <= LONGEST:
                out.append((left + own + right, [(len(left), len(left) + len(own) - 1, KINDS.index(kind) + 1)]))
    return out + [([text[a:b] for a, b in run[at:at + 20]], []) for run in stretches(text, known) for at in range(0, len(run), 20)]


def fit_spans(found: list[tuple[list[str], list[tuple[int, int, int]]]], rounds: int = 60, ridge: float = 0.05) -> SpanModel:
    """Maximum likelihood of whole segmentations, by gradient ascent with momentum."""
    shape = (len(FEATURES), 1 + len(KINDS))
    cells = []
    for words, spans in found:
        table = np.zeros((len(words), LONGEST, shape[0]))
        for end in range(len(words)):
            for length in range(1, min(LONGEST, end + 1) + 1):
                table[end, length - 1] = features(" ".join(words[end + 1 - length:end + 1]))
        truth, inside = np.zeros(shape), set()
        for first, last, kind in spans:
            truth[:, kind] += table[last, last - first]
            inside.update(range(first, last + 1))
        for i in set(range(len(words))) - inside:
            truth[:, 0] += table[i, 0]
        cells.append((table, truth))
    weights, speed = np.zeros(shape), np.zeros(shape)
    weights[0, 1:] = -3
    for _ in range(rounds if cells else 0):
        slope = -ridge * weights * len(cells) / 100
        for table, truth in cells:
            slope += truth - expected(table, weights)
        speed = 0.9 * speed + slope / len(cells)
        weights = weights + 0.3 * speed
    return SpanModel(weights)


def expected(table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expected features of each kind over all segmentations (forward and backward sums)."""
    n = len(table)
    scores = table @ weights
    scores[:, 1:, 0] = -np.inf
    spans = np.logaddexp.reduce(scores, axis=2)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    for end in range(n):
        k = min(LONGEST, end + 1)
        ahead[end + 1] = np.logaddexp.reduce(spans[end, :k] + ahead[end + 1 - k:end + 1][::-1])
    for start in range(n - 1, -1, -1):
        k = np.arange(min(LONGEST, n - start))
        behind[start] = np.logaddexp.reduce(spans[start + k, k] + behind[start + k + 1])
    out = np.zeros_like(weights)
    for length in range(min(LONGEST, n)):
        ends = np.arange(length, n)
        chance = np.exp(scores[ends, length] + (ahead[ends - length] + behind[ends + 1] - ahead[n])[:, None])
        out += table[ends, length].T @ chance
    return out


def train_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 1500,
                examples_used: int = 600) -> SpanModel:
    """Learn from at most ``documents`` whole texts that hold a digit or an at sign.

    Of the examples found there the driver gets at most ``examples_used``, chosen by hash;
    those with a word of more than 200 characters are left out.
    """
    marked = docs.where(F.col(text).rlike("[0-9@]"))
    keys = keep(marked.select(key, F.lit(1).alias("_one")), "marked-texts")
    rows = marked.select(key, text).join(F.broadcast(class_sample(keys, key, "_one", documents).select(key).distinct()), key, "left_semi")

    def find(batches):
        for batch in batches:
            found = [e for value in batch.column(0).to_pylist() for e in examples(value) if max(map(len, e[0])) <= 200]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.list_(pa.string())),
                                              pa.array([[list(s) for s in spans] for _, spans in found], pa.list_(pa.list_(pa.int32())))],
                                             names=["words", "spans"])

    found = rows.select(text).mapInArrow(find, "words array<string>, spans array<array<int>>")
    chosen = found.orderBy(F.xxhash64("words"), "words", "spans").limit(examples_used).collect()
    return fit_spans([(r["words"], r["spans"]) for r in chosen])


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def all_spans(text: str, known: list[tuple[str, int, int]], model: SpanModel) -> list[tuple[str, int, int]]:
    """The known spans and those that the model adds beside them."""
    out = list(known)
    for run in stretches(text, known):
        for first, last, kind in model.best([text[a:b] for a, b in run]):
            start, end = run[first][0], run[last][1]
            end -= len(text[start:end]) - len(text[start:end].rstrip(".,;:!?"))
            if all(end <= a or start >= b for _, a, b in known):
                out.append((kind, start, end))
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with ``n_email, n_ip, n_card, n_phone``, the plain matches of each kind,
    ``base_spans``, those matches, and ``spans``, them and what the model adds.

    Spans are written ``kind:start:end``, joined by commas, by kind and start, in code
    points with the end excluded.  A null or empty text has none; repeated rows each get
    theirs; existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def prepare():
        own = SpanModel(**shared.value)

        def find(texts: list) -> list:
            known = [base_spans(t) if t else [] for t in texts]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in known], pa.int64()) for kind in KINDS]
            return [*counts, pa.array(map(written, known), pa.string()),
                    pa.array([written(all_spans(t, spans, own)) if t else "" for t, spans in zip(texts, known)], pa.string())]

        return find

    return with_text_columns(docs, text, ", ".join(f"n_{kind} long" for kind in KINDS)
                             + ", base_spans string, spans string", prepare)
