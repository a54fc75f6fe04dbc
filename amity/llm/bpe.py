"""Byte-pair encoding and decoding with a tokenization automaton.

The merge list of a public word-end BPE vocabulary is compiled into a
deterministic automaton whose arcs are tokens: a path spells a text exactly
when its arcs are the tokens BPE gives that text. Merges are applied in rank
order, and merge number ``r`` of ``u`` and ``v`` into ``w`` adds one gadget:

* the arc ``v`` is cut from the state reached by ``u`` (those two would merge);
* the new arc ``w`` is open wherever ``u`` was open, and leads to a state that
  continues like the one after ``v``.

Copying the arcs of ``v``'s state for every merge would need a table of
tokens times tokens. The gadgets are stored as default links instead: each
token keeps the parts it was merged from, and each cut arc its rank, so the
tables are linear in the number of merges, and a transition follows the links.

Text is split into words first, so equal words are encoded once per worker.
Decoding looks up the label of each arc.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

WORD_END = "</w>"
#: Words and known transitions a worker remembers before it starts afresh.
REMEMBERED = 120_000


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def newer_letters() -> tuple[str, dict[int, str]]:
    """How the tokenizers library takes letters that are newer than Python's Unicode version.

    Returns those that are no letters to it, and the small letters of its capitals.
    """
    unnamed = "".join(c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) == "Cn")
    newer = regex.findall(r"\p{L}", unnamed)
    small = {ord(c): s for c in newer if (s := Lowercase().normalize_str(c)) != c}
    return "".join(part for part, _ in Split(Regex(r"\p{L}+"), "removed").pre_tokenize_str("".join(newer))), small


class TokenAutomaton:
    """Deterministic automaton over tokens, compiled from a ranked merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.end = "\n"  # one character for the word end: no byte letter is a line break
        own = lambda token: token[: -len(WORD_END)] + self.end if token.endswith(WORD_END) else token
        self.ids = {own(token): i for token, i in vocabulary.items()}
        self.labels = {i: token for token, i in vocabulary.items()}
        # Lengths of the tokens that begin with the same three letters, longest first.
        self.sizes: dict[str, list[int]] = {}
        for token in sorted(self.ids, key=len, reverse=True):
            sizes = self.sizes.setdefault(token[:3], [])
            if not sizes or sizes[-1] != len(token):
                sizes.append(len(token))
        # Gadgets: what each token was merged from and when, and the rank at which an arc is cut.
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            left, right = own(left), own(right)
            u, v, w = self.ids[left], self.ids[right], self.ids[left + right]
            self.cut.setdefault((u, v), rank)
            if w not in self.parts:
                self.parts[w], self.born[w] = (u, v), rank
        self.known: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, int, int]]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The tokens at one end of ``token`` through its merges: (token, born, merged on)."""
        if (spans := self.edges.get((token, side))) is None:
            spans = self.edges[token, side] = []
            part, until = token, len(self.born) + len(self.cut)
            while (since := self.born.get(part, -1)) >= 0:
                spans.append((part, since, until))
                part, until = self.parts[part][side], since
            spans.append((part, -1, until))
        return spans

    def follows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc ``token``."""
        key = (last, token)
        if (found := self.known.get(key)) is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[key] = not any(
                (rank := self.cut.get((u, v))) is not None and max(u_born, v_born) < rank < u_until and rank <= v_until
                for u, u_born, u_until in self._edge(last, 1)
                for v, v_born, v_until in self._edge(token, 0))
        return found

    def encode_word(self, letters: str) -> list[int]:
        """The only path that spells the word and its end.

        Each prefix of a word has one path, so a position that can't be
        continued is never tried again and the search stays linear.
        """
        text = letters + self.end
        ids, sizes, known = self.ids, self.sizes, self.known
        n, at, last, below = len(text), 0, -1, len(text) + 1
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        while at < n:
            head = text[at:at + 3]
            for size in (*sizes.get(head, ()), *((2, 1) if len(head) == 3 else (1,))):
                if size < below and (token := ids.get(text[at:at + size])) is not None and at + size not in dead:
                    if last < 0 or known.get((last, token)) or self.follows(last, token):
                        path.append(token)
                        starts.append(at)
                        at, last, below = at + size, token, n + 1
                        break
            else:
                if not path:
                    raise ValueError(f"the vocabulary can't spell {letters!r}")
                dead.add(at)
                path.pop()
                below, at = at - starts[-1], starts.pop()
                last = path[-1] if path else -1
        return path


class WordTable(dict):
    """The ids of words, as decimal text; words are encoded when first asked for."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton
        self.letters = byte_letters()

    def __missing__(self, word: str) -> str:
        if not (word.isascii() and word.isprintable()):
            word_bytes = word.encode("utf-8", "surrogatepass")
            letters = "".join(map(self.letters.__getitem__, word_bytes))
        else:
            letters = word
        ids = " ".join(map(str, self.automaton.encode_word(letters)))
        self[word] = ids
        return ids


class WordBpe:
    """A word-end BPE tokenizer read from the JSON text of a public vocabulary file.

    Follows the file's own rules: composed (NFC), lower-case text; words,
    single digits and runs of other signs; white space is dropped; the strings
    of special tokens are those tokens.
    """

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

    def __init__(self, vocabulary_json: str):
        file = json.loads(vocabulary_json)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in file["model"]["merges"]]
        self.automaton = TokenAutomaton(file["model"]["vocab"], pairs)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        labels = self.automaton.labels | {i: text for text, i in self.special.items()}
        self.labels = {str(i): label for i, label in labels.items()}
        self.words = WordTable(self.automaton)
        self._split = regex.compile(self.SPLIT).findall
        # Rare characters, so texts that hold one are split by a slower pattern of their own.
        # They are looked for by their hash: a pattern would compare each letter of a text with thousands of them.
        signs, self._small = newer_letters()
        self._capitals, self._later = frozenset(map(chr, self._small)), frozenset(signs)
        ends = [[c for c in signs if chr(ord(c) + side) not in self._later] for side in (-1, 1)]
        later = "[" + ("".join(map("{}-{}".format, *ends)) or "\n") + "]"
        self._split_later = regex.compile(
            self.SPLIT.replace(r"[\p{L}]+", rf"(?:(?!{later})\p{{L}})+").replace(r"[^\s\p{L}\p{N}]+", rf"(?:{later}|[^\s\p{{L}}\p{{N}}])+")).findall
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _plain(self, text: str) -> str:
        if not text:
            return ""
        split = self._split
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no special form at a word's end
            if not self._capitals.isdisjoint(text):
                text = text.translate(self._small)
            if not self._later.isdisjoint(text):
                split = self._split_later
        ids = " ".join(map(self.words.__getitem__, split(text.lower())))
        if len(self.words) > REMEMBERED:
            self.words.clear()
        return ids

    def encode(self, text: str | None) -> str:
        """The token ids as decimal numbers joined by one space; null and empty give no ids."""
        text = text or ""
        if self._special is None or not any(s in text for s in self.special):
            return self._plain(text)
        parts = [str(self.special[p]) if p in self.special else self._plain(p) for p in self._special.split(text)]
        return " ".join(filter(None, parts))

    def decode(self, ids: str) -> str:
        """The arc labels of the ids, joined by one space as the vocabulary file has no decoder."""
        return " ".join(map(self.labels.__getitem__, ids.split()))


_LOADED: dict[str, WordBpe] = {}


def _tokenizer(vocabulary_json: str) -> WordBpe:
    """Compiled once per Python worker and vocabulary."""
    key = hashlib.sha256(vocabulary_json.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(vocabulary_json)
    return _LOADED[key]


def read_vocabulary(path: str) -> str:
    """The JSON text of a tokenizer file that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _mapped(docs: DataFrame, vocabulary_json: str, id_column: str, text_column: str, schema: str, row) -> DataFrame:
    # The vocabulary is a file of fixed size (a few MB), whatever the corpus is.
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def apply(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            rows = [row(bpe, text) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    id_type = docs.schema[id_column].dataType.simpleString()
    names = [part.split()[0] for part in schema.split(", ")]
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInPandas(apply, f"id {id_type}, {schema}").withColumnRenamed("id", id_column)


def encode_texts(docs: DataFrame, vocabulary_json: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every text: id column, ``n_tokens`` and ``ids``, decimal ids joined by a space.

    A null or empty text has no tokens and empty ``ids``. Repeated rows give
    repeated rows; other columns of ``docs`` are ignored.
    """
    def row(bpe: WordBpe, text: str | None):
        ids = bpe.encode(text)
        return ids.count(" ") + 1 if ids else 0, ids

    return _mapped(docs, vocabulary_json, id_column, text_column, "n_tokens bigint, ids string", row)


def decode_ids(encoded: DataFrame, vocabulary_json: str, id_column: str = "doc_id",
               ids_column: str = "ids") -> DataFrame:
    """Texts spelled by rows of token ids, as written by ``encode_texts``: id column and ``text``."""
    return _mapped(encoded, vocabulary_json, id_column, ids_column, "text string",
                   lambda bpe, ids: (bpe.decode(ids or ""),))


def token_digests(docs: DataFrame, vocabulary_json: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Encode and decode every text in one pass; return sizes and digests instead of the texts.

    Columns: id column, ``n_tokens``, ``ids_sha256`` of the decimal ids joined
    by one space and ``decoded_sha256`` of the decoded text in UTF-8.
    """
    def row(bpe: WordBpe, text: str | None):
        ids = bpe.encode(text)
        back = bpe.decode(ids)
        return (ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(back.encode()).hexdigest())

    return _mapped(docs, vocabulary_json, id_column, text_column,
                   "n_tokens bigint, ids_sha256 string, decoded_sha256 string", row)
