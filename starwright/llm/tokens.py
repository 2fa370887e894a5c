"""Fast exact token ids from a ``tokenizers`` file.

Most words of a corpus repeat, so each worker remembers the ids of the pieces
it has met and sends only new pieces through the tokenizer.  Texts are cut
only where the tokenizer's own splitting pattern always cuts, so the joined
ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from starwright.llm import worker_memory

#: Pieces remembered per worker; beyond it the memory starts anew.
REMEMBERED_PIECES = 1_000_000
#: Pieces longer than this are encoded each time, so memory stays bounded.
LONGEST_REMEMBERED = 64
BYTES_PER_STEP = 8_000_000
WORDS_PER_TEXT = 100

_SPACE_AMONG_SPACES = r"[\s\v\x1c-\x1f\x85\p{Z}] [\s\v\x1c-\x1f\x85\p{Z}]"
_SIGN_AFTER_LETTER = r"([a-z])([.,;:!?])"
_SAFE_CUT = re.compile(r"(?= \S)|(?<=\S)(?= )")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's definition (a few MB), sent to every executor once."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Encoder:
    """Token ids as little-endian unsigned 32-bit integers, one ``bytes`` per text.

    ``space_starts_word`` says how the tokenizer splits: True if a space
    belongs to the word after it (byte-level vocabularies), False if white
    space only separates words and is dropped.  A special string inside a text
    gives its special token, as the library has it.
    """

    def __init__(self, definition: str, space_starts_word: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.space_starts_word = space_starts_word
        self.known: dict[str, bytes] = {}
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[:1]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _new_ids(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of unknown pieces.

        Plain words go through the tokenizer as lines of one text: a line
        break between two words is always a token of its own.
        """
        out = {}
        plain = [x for x in pieces if x[-1:].isalpha() and x.isprintable()] if self.space_starts_word else []
        for at in range(0, len(plain), WORDS_PER_TEXT):
            lines = plain[at : at + WORDS_PER_TEXT]
            ids = np.array(self.tokenizer.encode("\n".join(lines), add_special_tokens=False).ids, dtype="<u4")
            breaks = np.flatnonzero(ids == self.line_break)
            raw = ids.tobytes()
            starts = [0, *(4 * (breaks + 1)).tolist()]
            ends = [*(4 * breaks).tolist(), len(raw)]
            out.update((x, raw[i:j]) for x, i, j in zip(lines, starts, ends, strict=True))
        rest = [x for x in pieces if x not in out]
        out.update(zip(rest, self._ids(rest)))
        return out

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.known.get, pieces))
        missing = [i for i, x in enumerate(found) if x is None]
        if missing:
            ids = self._new_ids(list({pieces[i] for i in missing}))
            for i in missing:
                found[i] = ids[pieces[i]]
            if len(self.known) + len(ids) > REMEMBERED_PIECES:
                self.known = {}
            self.known.update((k, v) for k, v in ids.items() if len(k) <= LONGEST_REMEMBERED)
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        out, at = [], 0
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BYTES_PER_STEP)))
            out += self._encode(texts.slice(at, end - at))
            at = end
        return out

    def _encode(self, texts: pa.Array) -> list[bytes]:
        whole = texts
        if not self.space_starts_word:
            # The vocabulary ignores case and never joins letters with these signs: fewer forms to remember.
            texts = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
            texts = pc.replace_substring_regex(texts, _SIGN_AFTER_LETTER, r"\1 \2")
        lists = pc.split_pattern(texts, " ")
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        codes, kinds = words.indices.to_numpy(), words.dictionary.to_pylist()
        if self.space_starts_word:  # a text's first word has no space before it
            firsts = lists.flatten().take(pa.array(offsets[:-1])).to_pylist()
            codes = codes.copy()
            codes[offsets[:-1]] = np.arange(len(kinds), len(kinds) + len(firsts))
            kinds = [" " + x for x in kinds] + firsts
        parts = self._look_up(kinds)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        pool = np.frombuffer(b"".join(parts), dtype="<u4")
        starts = np.cumsum(lengths) - lengths
        n = lengths[codes]
        ends = np.cumsum(n)
        ids = pool[np.repeat(starts[codes] - (ends - n), n) + np.arange(n.sum())].tobytes()
        cuts = (4 * np.concatenate([[0], ends])[offsets]).tolist()
        out = [ids[i:j] for i, j in zip(cuts, cuts[1:])]
        if self.space_starts_word:
            for i in np.flatnonzero(pc.match_substring_regex(texts, _SPACE_AMONG_SPACES).to_numpy(zero_copy_only=False)):
                out[i] = b"".join(self._look_up(_SAFE_CUT.split(texts[int(i)].as_py())))
        for special in self.special:  # a special string also cuts the text around it
            for i in np.flatnonzero(pc.match_substring(texts, special, ignore_case=True).to_numpy(zero_copy_only=False)):
                out[i] = self._ids([whole[int(i)].as_py()])[0]
        return out


def one_thread() -> None:
    """Keep the tokenizer to its own core: Spark already fills the others."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


def encoder(shared: Broadcast, space_starts_word: bool) -> Encoder:
    """This worker's encoder for a shared tokenizer, kept between tasks."""
    definition = shared.value
    one_thread()
    key = ("encoder", hash(definition), space_starts_word)
    return worker_memory.kept(key, lambda: Encoder(definition, space_starts_word))
