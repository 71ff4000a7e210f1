"""Personal data in texts: checked patterns, widened by a linear-chain model.

Four kinds are found: e-mail addresses, IP addresses, payment card numbers and
phone numbers. Patterns with validity checks give the base spans. A conditional
random field over word shapes adds spans that the patterns miss, such as
`jane.doe (at) example.org` or a card number with dots. It learns from a bounded
sample of the corpus, in which the patterns label what they find and the same
findings are also written in such other ways.

A null or empty text has no spans. Repeated rows are each reported. Spans count
code points, with an exclusive end. The model reads runs of marked words; runs over
64 words are cut there, so only a span across such a cut can be missed.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm import tagger
from carbonstar.llm.texts import Memo, add_from_text, read_table, rows_from_text

KINDS = ("email", "ip", "card", "phone")

# The patterns run only inside stretches that can hold them, and from fixed
# anchors, so that the time stays linear in the text's length.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMERIC = re.compile(r"[+0-9][0-9 ().+-]{5,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind that pass its check."""
    found = _emails(text) if "@" in text else []
    ips, cards, phones = [], [], []
    for area in _NUMERIC.finditer(text):
        where = area.span()
        for m in _IP.finditer(text, *where):
            # A part longer than 255 has more digits or a larger value; zeros in front don't count.
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                ips.append(("ip", *m.span()))
        for m in _CARD.finditer(text, *where):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                cards.append(("card", *m.span()))
        if "+" in area[0]:
            for m in _PHONE.finditer(text, *where):
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    phones.append(("phone", *m.span()))
    return found + ips + cards + phones


def _emails(text: str) -> list[Span]:
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            free = m.end()
    return found


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


# Chains for the tagger: neighbouring words with a digit, an at sign (also spelt out in
# brackets) or a dot between letters, and the word before a lone at sign. Other
# words are never labelled, which cuts a text into independent short chains.
N_FEATURES, MAX_CHAIN = 1 << 13, 64
_MARK = re.compile(r"[0-9@]|[(\[{]at[)\]}]|(?<=[^\W\d_])\.(?=[^\W\d_])")
_SPACE, _LONE_AT = re.compile(r"\s"), ("@", "at")
#: Other ways to write an at sign, an address's dots, a card's separators and a phone number's plus.
DISGUISES = {"email": (" (at) ", "(at)", "[at]", " @ "), "ip": ("[.]", "(.)", " . "), "card": (".", "_", "/"), "phone": ("00", "tel:", "(+)")}
LABELS = 1 + 2 * len(KINDS)  # outside; first word and later word of each kind
_EDGES = " \"'.,;:!?#$%&*|<>[]{}"


def chains(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring marked words, as offsets without outer punctuation."""
    out: list[list[tuple[int, int]]] = []
    end = 0
    while m := _MARK.search(text, end):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        gap = text[end:start] if start - end < 3 else "x"
        stop = _SPACE.search(text, m.end())
        last, end = end, stop.start() if stop else len(text)
        if not (last and out and not gap.strip() and len(out[-1]) < MAX_CHAIN):
            out.append([])
            if text[slice(*_trim(text, start, end))] in _LONE_AT:
                before = stop_before = len(text[last:start].rstrip()) + last
                while before > last and not text[before - 1].isspace():
                    before -= 1
                if before < stop_before:
                    out[-1].append((before, stop_before))
        out[-1].append((start, end))
    return out


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in _EDGES:
        start += 1
    while end > start and text[end - 1] in _EDGES:
        end -= 1
    return start, end


def _shape(word: str) -> list[int]:
    """Hashed features of one word: its shape with and without lengths, and checks."""
    full = re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "0", word))
    digits = re.sub(r"\D", "", word)
    short = re.sub(r"(.)\1+", r"\1", full)
    facts = [
        f"s{full[:40]}", f"c{short[:40]}", f"n{min(len(digits), 20)}", f"@{word.count('@')}.{min(word.count('.'), 5)}",
        f"+{word[:1] == '+'}{'(' in word}", f"l{16 <= len(digits) <= 19 and digits.isascii() and _luhn(digits)}",
        f"i{_is_ip(word)}", f"w{word if word in _LONE_AT else ''}",
    ]
    return [zlib.crc32(f.encode()) % N_FEATURES for f in facts]


def _is_ip(word: str) -> bool:
    parts = re.findall(r"[0-9]+", word)
    return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)


def _is_possible(kind: str, found: str) -> bool:
    """Whether a span that the model proposes holds what its kind needs, however it is written."""
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 17  # with 00 in front
    return _is_ip(found) if kind == "ip" else re.search(r"\w\W*(?:@|\bat\b)\W*\w.*\.\w", found) is not None


def disguised(text: str, spans: list[Span], ways: dict[str, tuple[str, ...]] = DISGUISES) -> tuple[str, list[Span]]:
    """The text with its findings written in other ways, and where they are then."""
    out, found, end, length = [], [], 0, 0
    for kind, s, e in sorted(spans, key=lambda s: s[1:]):
        if s < end or not ways.get(kind):
            continue
        old = text[s:e]
        way = ways[kind][zlib.crc32(old.encode("utf-8", "replace")) % len(ways[kind])]
        new = way.join(re.findall(".{1,4}", re.sub("[ -]", "", old))) if kind == "card" else old.replace({"email": "@", "ip": ".", "phone": "+"}[kind], way)
        length += s - end
        found.append((kind, length, length + len(new)))
        length += len(new)
        out += [text[end:s], new]
        end = e
    return "".join([*out, text[end:]]), found


def _features(text: str, chain: list[tuple[int, int]], shape: Memo) -> np.ndarray:
    words = [shape[text[slice(*_trim(text, s, e))]] for s, e in chain]
    around = [[N_FEATURES - 1] * 2, *(w[1:3] for w in words), [N_FEATURES - 2] * 2]
    return np.array([w + around[i] + [x ^ 1 for x in around[i + 2]] for i, w in enumerate(words)])


def _gold(chain: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    labels, last = [], None
    for start, end in chain:
        hit = next(((KINDS.index(k), s) for k, s, e in spans if s < end and start < e), None)
        labels.append(0 if hit is None else 1 + 2 * hit[0] + (hit == last))
        last = hit
    return labels


def _with_spans(runs: list, spans: list[Span]):
    """Each chain with the spans that touch it, in one sweep."""
    ahead, near = sorted(spans, key=lambda s: s[1])[::-1], []
    for run in runs:
        while ahead and ahead[-1][1] < run[-1][1]:
            near.append(ahead.pop())
        near = [s for s in near if s[2] > run[0][0]]
        yield run, near


def fit_tagger(docs: DataFrame, sample: int = 5000, text: str = "text", ways: dict[str, tuple[str, ...]] = DISGUISES) -> tagger.ChainModel:
    """Train on `sample` chains in the order of a hash of their shapes; the patterns label them.

    Texts with findings are read twice, the second time with the findings written in other `ways`. Equal chains count once, so groups of copies don't crowd out the rest.
    """

    def start():
        shape = Memo(_shape)

        def work(_, texts):
            feats, gold = {}, []
            for t in texts:
                base = base_spans(t)
                for version, spans in ((t, base), disguised(t, base, ways))[: 2 if base else 1]:
                    for run, near in _with_spans(chains(version), spans):
                        key = _features(version, run, shape).astype(np.int32).tobytes()
                        if key not in feats:
                            feats[key] = len(gold)
                            gold.append(_gold(run, near))
            return pa.RecordBatch.from_arrays([pa.array(list(feats), pa.binary()), pa.array(gold, pa.list_(pa.int32()))], ["feats", "gold"])

        return work

    rows = rows_from_text(docs, "feats binary, gold array<int>", start, text=text)
    chosen = rows.groupBy("feats").agg(F.min("gold").alias("gold")).orderBy(F.xxhash64("feats"), "feats").limit(sample).collect()
    gold = [np.array(r["gold"]) for r in chosen]
    feats = [np.frombuffer(r["feats"], np.int32).reshape(len(g), -1) for r, g in zip(chosen, gold, strict=True)]
    return tagger.fit(feats, gold, N_FEATURES, LABELS)


def _more_spans(texts: list[str], base: list[list[Span]], model: tagger.ChainModel, shape: Memo) -> list[list[Span]]:
    """What the model finds beside the base spans; what touches one of those is dropped."""
    where = [(i, run, near) for i, t in enumerate(texts) for run, near in _with_spans(chains(t), base[i])]
    paths = model.decode([_features(texts[i], run, shape) for i, run, _ in where])
    more: list[list[Span]] = [[] for _ in texts]
    for (i, run, known), path in zip(where, paths, strict=True):
        if not path.any():
            continue
        cuts = [t for t, label in enumerate(path) if t == 0 or label == 0 or label % 2 or (label - 1) // 2 != (path[t - 1] - 1) // 2]
        for a, b in pairwise([*cuts, len(path)]):
            if path[a]:
                start, end = _trim(texts[i], run[a][0], run[b - 1][1])
                kind = KINDS[(path[a] - 1) // 2]
                if start < end and not any(s < end and start < e for _, s, e in known) and _is_possible(kind, texts[i][start:end]):
                    more[i].append((kind, start, end))
    return more


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame, model: tagger.ChainModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add counts per kind, a digest of the base spans, and all spans.

    New columns: n_email, n_ip, n_card, n_phone (base spans), base_sha256 (of
    `kind:start:end`, by kind and start), n_added and spans (base and added).
    """

    def start():
        shape = Memo(_shape)

        def work(texts):
            base = [base_spans(t) for t in texts]
            more = _more_spans(texts, base, model, shape)
            every = [sorted(b + m, key=lambda s: (KINDS.index(s[0]), s[1])) for b, m in zip(base, more, strict=True)]
            counts = [[sum(s[0] == kind for s in b) for b in base] for kind in KINDS]
            return [*counts, [hashlib.sha256(joined(b).encode()).hexdigest() for b in base], [len(m) for m in more], [joined(s) for s in every]]

        return work

    fields = {f"n_{kind}": "bigint" for kind in KINDS} | {"base_sha256": "string", "n_added": "bigint", "spans": "string"}
    return add_from_text(docs, fields, start, keep=keep, text=text)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the folder's `documents`."""
    docs = read_table(spark, root, "documents")
    return find_personal_data(docs, fit_tagger(docs), keep=["doc_id"])
