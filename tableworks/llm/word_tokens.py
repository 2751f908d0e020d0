"""Token ids of a byte-pair vocabulary whose words end in a mark and whose white space is dropped."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import cached_property
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tableworks.llm.batches import add_columns, broadcast_value

#: Splits lower-case text as the vocabulary's file says.
PIECES = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
WORD_END = "</w>"
WORD = regex.compile(r"\P{White_Space}+")
#: str.split() also splits at these, though they are no white space.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: The faster encoder takes words of these letters only. On others, libraries
#: differ in the version of Unicode that they know, so the file's own library takes them.
COMMON = regex.compile(r"[!-\u024f]+")
#: Distinct words of which a task remembers the ids.
KNOWN = 1_000_000

IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])


def ids_by_bytes(tokenizer: str) -> dict[bytes, int]:
    """The ids in a tokenizer file's text by their bytes; a space stands for the end of a word.

    The file must number its merges in the order in which they apply, since the
    ids then say which merge goes first.
    """
    model = json.loads(tokenizer)["model"]
    vocabulary, merges = model["vocab"], [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    merged = [vocabulary["".join(pair)] for pair in merges]
    if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or merged != sorted(set(merged)):
        raise ValueError("the file holds no byte-pair vocabulary with word ends and ordered merges")
    # The file writes printable bytes as themselves, and the others as the characters from U+0100 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    ids = {}
    for token, number in vocabulary.items():
        letters = token.removesuffix(WORD_END)
        if all(letter in byte_of for letter in letters) and not letters.startswith("<|"):
            ids[bytes(map(byte_of.get, letters)) + b" " * token.endswith(WORD_END)] = number
    return ids


def split_words(text: str) -> list[str]:
    return WORD.findall(text) if SEPARATORS.search(text) else text.split()


class WordEncoder:
    """Encodes texts by their distinct words, each of which is encoded once."""

    def __init__(self, tokenizer: str):
        vocabulary = ids_by_bytes(tokenizer)
        self.fast = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=vocabulary, special_tokens={})
        self.pieces, self.between = regex.compile(PIECES), vocabulary[b"\n"]
        self.tokenizer = tokenizer
        self.forget()

    @cached_property
    def exact(self) -> Tokenizer:
        """The file's own library, which few tasks need."""
        own = Tokenizer.from_str(self.tokenizer)
        own.encode_special_tokens = True
        return own

    def forget(self) -> None:
        #: Words by number, in the order in which they came up; a new word gets the next number.
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.ids, self.first, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode the words that were numbered last."""
        common = np.ones(len(words), bool)
        if not COMMON.fullmatch("".join(words)):
            common = np.fromiter((COMMON.fullmatch(word) is not None for word in words), bool, len(words))
        spaced = self.pieces.sub(r"\1 ", "\n".join(compress(words, common)).lower())
        found = np.array(self.fast.encode_ordinary(spaced + "\n"), np.int32)
        between = found == self.between
        lists = [one.ids for one in self.exact.encode_batch_fast(list(compress(words, ~common)), add_special_tokens=False)] if not common.all() else []
        ids = np.concatenate([found[~between], np.fromiter(chain.from_iterable(lists), np.int32)])
        sizes = np.concatenate([np.diff(np.flatnonzero(between), prepend=-1)[:common.sum()] - 1, np.array([len(own) for own in lists], np.int64)])
        places = np.argsort(np.argsort(~common, kind="stable"))
        self.first = np.concatenate([self.first, (np.cumsum(sizes) - sizes + len(self.ids))[places]])
        self.size, self.ids = np.concatenate([self.size, sizes[places]]), np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids end, from 0 on."""
        split = [split_words(text) for text in texts]
        if len(self.known) > KNOWN:
            self.forget()
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        if len(self.known) > before:
            self.learn(list(islice(self.known, before, None)))
        sizes = self.size[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.first[numbers] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[places], ends[np.cumsum([0, *map(len, split)])]


def encode_by_words(docs: DataFrame, tokenizer: str, last: int | None = None) -> DataFrame:
    """Add ``ids`` of each whole ``text``, followed by the id ``last`` if given.

    ``tokenizer`` is the text of a tokenizer file.

    Null and empty texts have no ids of their own. Strings that look like
    special tokens are ordinary text. An input column ``ids`` is replaced, other
    columns stay.
    """
    held, made = broadcast_value(docs.sparkSession, tokenizer), []
    tail = [] if last is None else [last]

    def encode(batch: pa.RecordBatch) -> list:
        if not made:
            made.append(WordEncoder(held()))
        ids, ends = made[0].encode([text or "" for text in batch["text"].to_pylist()])
        if tail:
            ids = np.insert(ids, ends[1:], tail[0])
            ends = ends + np.arange(len(ends))
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))]

    return add_columns(docs, IDS, encode)
