"""Convert text to token ids with a trained tokenizer from the ``tokenizers`` library."""

import re
from array import array
from dataclasses import dataclass
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from plotseek.llm.frames import Columns, map_texts

_MAX_CACHE_BYTES = 200 * 2**20
_CACHE_ENTRY_BYTES = 120
# Latin-1 letters (unchanged by Unicode composition), followed by optional ASCII punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_PROBE_TEXT = " One  WORD,\tit's\n2 Éclairs... (naïve?) unpronounceables!' ".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, its end-of-document id, and the data type of packed ids."""

    definition: str
    end_id: int
    by_word: bool
    size: int

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> "Vocabulary":
        """Load a tokenizer from a JSON file. Executors do not need access to the file.

        Set ``by_word`` if the tokenizer is case-insensitive, drops whitespace, and never produces
        a token that spans whitespace or a letter-to-punctuation boundary. Each word is then encoded
        once and cached, which is several times faster.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = _TokenIdCache(tokenizer, "I")
        if by_word and cache.encode_by_word(_PROBE_TEXT) != cache.encode(_PROBE_TEXT):
            raise ValueError(f"The tokenizer in {path} cannot be applied word by word.")
        vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(tokenizer.to_str(), end_id, by_word, vocab_size)

    @property
    def typecode(self) -> str:
        """The NumPy and ``array`` type code of the smallest unsigned type that fits every id."""
        return "H" if self.size <= 2**16 else "I"


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and packed ``ids``: all its tokens, if any, then the end id."""
    # Workers reuse a broadcast value across tasks, so the word cache stored in it is reused too.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    encode = partial(
        _encode, shared, vocabulary.typecode, vocabulary.end_id, vocabulary.by_word
    )
    return docs.select(
        "doc_id", map_texts(encode, "ids binary", col("text"))["ids"].alias("ids")
    )


class _TokenIdCache(dict):
    """A lazily populated cache of packed token ids by word, cleared when over its size limit."""

    def __init__(self, tokenizer: Tokenizer, typecode: str):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.typecode = typecode
        self.used_bytes = 0

    def encode(self, text: bytes) -> bytes:
        """Encode the whole text to packed token ids, bypassing the cache."""
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array(self.typecode, encoding.ids).tobytes()

    def encode_by_word(self, text: bytes) -> bytes:
        """Encode the text to packed token ids word by word, using the cache."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if self.used_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self.used_bytes = 0
        ids = self[word] = self._encode_word(word)
        self.used_bytes += len(word) + len(ids) + _CACHE_ENTRY_BYTES
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            # Skip normalization and pre-tokenization: no-ops here that cost more than the model.
            tokens = self.model.tokenize(word.decode())
            return array(self.typecode, [token.id for token in tokens]).tobytes()
        match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if match and (letters := match[1].lower().encode()) != word:
            return self[letters] + self[match[2].encode()]
        return self.encode(word)


def _encode(
    shared: Broadcast, typecode: str, end_id: int, by_word: bool, texts: list[bytes]
) -> Columns:
    if "known" not in shared.value:
        shared.value["known"] = _TokenIdCache(
            Tokenizer.from_str(shared.value["definition"]), typecode
        )
    cache = shared.value["known"]
    end_token = array(typecode, [end_id]).tobytes()
    encode = cache.encode_by_word if by_word else cache.encode
    return {"ids": [encode(text) + end_token for text in texts]}
