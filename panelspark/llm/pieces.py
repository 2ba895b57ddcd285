r"""Splitting texts into the pieces that a byte-level BPE tokenizer encodes one by one.

The split is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
computed in numpy from the class of each character, for a block of texts at a time.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from panelspark.llm.word_arrays import mix, rolled_hashes, text_blocks, text_bytes

#: Bytes of text split at once; a longer text is split alone.
PART_BYTES = 1 << 18

_OTHER, _LETTER, _NUMBER, _BLANK, _UNSEEN = range(5)
_KINDS = {"L": _LETTER, "N": _NUMBER}
#: The class of every code point; each is looked up when it first occurs.
_CLASSES = np.full(0x110000, _UNSEEN, np.uint8)
_CLASSES[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _BLANK


def _classes(chars: np.ndarray) -> np.ndarray:
    """The class of each character: letter, number, white space or other."""
    kind = _CLASSES[chars]
    unseen = np.unique(chars[kind == _UNSEEN])
    if not len(unseen):
        return kind
    _CLASSES[unseen] = [_KINDS.get(unicodedata.category(chr(c))[0], _OTHER) for c in unseen.tolist()]
    return _CLASSES[chars]


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Offsets of each text's pieces, every piece as an index, and the distinct pieces those stand for.

    Texts are split a part at a time, since splitting takes some hundred bytes for each character.
    """
    seen, place, words = np.zeros(0, np.uint64), np.zeros(0, np.int64), []  # hashes, ascending, and where their pieces stand
    sizes, pieces = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for a, b in text_blocks(texts, PART_BYTES):
        at, index, keys, start, end, raw = _split_part(texts.slice(a, b - a))
        sizes.append(np.diff(at))
        near = np.searchsorted(seen, keys)
        old = near < len(seen)
        old[old] = seen[near[old]] == keys[old]
        here = np.empty(len(keys), np.int64)
        here[old] = place[near[old]]
        here[~old] = len(words) + np.arange(len(keys) - old.sum())
        words += [raw[i:j] for i, j in zip(start[~old].tolist(), end[~old].tolist())]
        seen, place = np.insert(seen, near[~old], keys[~old]), np.insert(place, near[~old], here[~old])
        pieces.append(here[index])
    return np.cumsum(np.concatenate(sizes)), np.concatenate(pieces), words


def _split_part(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Offsets of each text's pieces, every piece as an index, the distinct pieces' hashes and spans, and the bytes they are in."""
    data, at = text_bytes(texts)
    raw = data.tobytes()
    chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    if not len(chars):
        none = np.zeros(0, np.int64)
        return np.zeros(len(texts) + 1, np.int64), none, none.astype(np.uint64), none, none, raw
    byte_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each character
    text_at = np.searchsorted(byte_at, at)
    kind, size = _classes(chars), len(chars)

    opens = np.zeros(size + 1, bool)  # where a text starts, and the end
    opens[text_at] = True
    run = opens.copy()  # where the class changes too
    run[1:-1] |= kind[1:] != kind[:-1]
    begin = run.copy()
    blank = np.append(kind == _BLANK, False)
    # The last blank before other characters stands alone; a plain space joins what follows.
    last = np.flatnonzero(blank[:-1] & run[1:] & ~opens[1:])
    begin[last] = True
    begin[last[chars[last] == 32] + 1] = False
    # An apostrophe that starts a piece takes the ending of a contraction with it.
    mark = np.flatnonzero((chars[:-1] == 39) & begin[:-2] & run[1:-1] & ~opens[1:-1] & (kind[1:] == _LETTER))
    one = chars[mark + 1]
    two = np.where((mark + 2 < size) & ~opens[np.minimum(mark + 2, size)], chars[np.minimum(mark + 2, size - 1)], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    for chosen, letters in ((short, 1), (long, 2)):
        begin[mark[chosen] + 1] = False
        begin[mark[chosen] + 1 + letters] = True

    edge = np.flatnonzero(begin)
    keys = rolled_hashes(mix(chars.astype(np.uint64) + np.uint64(1)), edge[:-1], edge[1:])
    keys, first, index = np.unique(keys, return_index=True, return_inverse=True)
    return np.searchsorted(edge[:-1], text_at), index, keys, byte_at[edge[first]], byte_at[edge[first + 1]], raw
