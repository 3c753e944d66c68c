"""Token ids of whole texts, in Arrow batches."""

from __future__ import annotations

import os
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Marks that are never in one token with a letter or digit before them.
_MARKS = b".,;:!?*#$"
#: Words that one encoder remembers.
KNOWN_WORDS = 1_000_000


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer(path: str | None = None) -> str:
    """The tokenizer at ``path``, by default the word-level BPE file in the folder ``TOKENIZER_DIR``."""
    return read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _ends_in_letter_or_digit(word: bytes) -> bool:
    """Also once the tokenizer has normalised it, since some letters turn into a letter and a combining mark."""
    return word[-1:].isalnum() or normalize("NFC", word.decode("utf-8", "replace")[-1:]).lower().isalnum()


class TextEncoder:
    """Encodes batches of texts, each followed by ``end_id``.

    The tokenizer must drop white space, and split between a letter or digit and a mark after it, as
    word-level BPE does. So every distinct word is encoded once, and so is what stands before its closing marks.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._known: dict[bytes, bytes] = {}
        self._between = self._ids("\0")[0]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. The words are encoded as one text, which costs less, with a zero character between them."""
        ids = self._ids(b" \0 ".join(words).decode("utf-8", "replace"))
        cuts, whole = (np.flatnonzero(ids == self._between) * 4).tolist(), ids.tobytes()
        return [whole[a:b] for a, b in zip([0, *[c + 4 for c in cuts]], [*cuts, len(whole)], strict=True)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode ``words`` and remember them."""
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        known = self._known
        words = [word for word in words if word not in known]
        marked = [(word, stem) for word, stem in zip(words, [word.rstrip(_MARKS) for word in words])
                  if len(stem) < len(word) and _ends_in_letter_or_digit(stem)]
        parts = set(words).difference([word for word, _ in marked])
        parts.update([stem for _, stem in marked], [word[len(stem):] for word, stem in marked])
        fresh = [part for part in parts if part not in known]
        plain = [part for part in fresh if b"\0" not in part]
        for i in range(0, len(plain), 2000):
            known.update(zip(plain[i:i + 2000], self._encode_words(plain[i:i + 2000])))
        known.update((part, self._ids(part.decode("utf-8", "replace")).tobytes()) for part in fresh if b"\0" in part)
        for word, stem in marked:
            known[word] = known[stem] + known[word[len(stem):]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (UTF-8 as binary; null is empty) in a row, and where each text starts, with the end."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, b"").view(pa.string()))
        words = split.flatten().dictionary_encode()
        vocabulary = words.dictionary.view(pa.binary()).to_pylist()
        self._learn(vocabulary)
        encoded = list(map(self._known.__getitem__, vocabulary))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(encoded), "<u4")))
        flat = lists.take(words.indices).flatten().to_numpy()
        # Tokens before each word, and so before each text; every text adds its end id.
        before = np.concatenate(([0], np.cumsum(sizes[words.indices.to_numpy()])))
        texts_at = before[split.offsets.to_numpy() - split.offsets[0].as_py()] + np.arange(len(split) + 1)
        ids = np.full(texts_at[-1], self._end_id, "<u4")
        is_word = np.ones(len(ids), bool)
        is_word[texts_at[1:] - 1] = False
        ids[is_word] = flat
        return ids, texts_at
