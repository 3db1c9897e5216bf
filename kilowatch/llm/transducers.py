"""Finite-state transducers for byte-level BPE encoding and decoding, with lazily built transitions."""

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

_SINGLE_BYTES = [bytes([value]) for value in range(256)]
_NO_MERGE = 2**32
REPLACEMENT_CHAR = "�"


class BoundedCache(dict):
    """Cache that computes missing entries on demand and evicts all entries when it reaches capacity."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        if len(self) >= self.capacity:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a token-to-rank mapping. A token's rank is also its ID."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }
    if not all(byte in ranks for byte in _SINGLE_BYTES):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class MergeTransducer:
    """Streaming BPE encoder that emits token IDs, as packed 32-bit integers, as soon as they are final.

    A nondeterministic transducer would branch on where the current token starts: any split point
    whose remaining bytes are a prefix of some token. Merges never cross a token boundary, so each
    candidate encodes the bytes before its split independently. A deterministic state represents all
    candidates at once and is identified by its pending bytes. A transition emits the tokens shared
    by all candidates, so the lookahead depends on the vocabulary and not on the input.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 400_000) -> None:
        self._ranks = ranks
        self._longest = max(map(len, ranks))
        self._token_starts = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._merged = BoundedCache(self._merge, max_transitions // 4)
        self._transitions = BoundedCache(self._determinise, max_transitions)
        self._sizes = {rank: len(token) for token, rank in ranks.items()}

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text as packed token IDs. An exact vocabulary match bypasses merging."""
        if piece in self._ranks:
            return array("I", [self._ranks[piece]]).tobytes()
        output = []
        state = b""
        transitions = self._transitions
        for byte in piece:
            ids, state = transitions[state + _SINGLE_BYTES[byte]]
            output.append(ids)
        output.append(self._merged[state])
        return b"".join(output)

    def step(self, state: bytes, byte: int) -> tuple[bytes, bytes]:
        """Consume one byte and return the emitted token IDs and the next state."""
        return self._transitions[state + _SINGLE_BYTES[byte]]

    def _determinise(self, pending: bytes) -> tuple[bytes, bytes]:
        if pending in self._token_starts:
            return b"", pending
        common_ids = self._merged[pending]
        for split in range(max(len(pending) - self._longest, 1), len(pending)):
            if pending[split:] in self._token_starts:
                candidate_ids = self._merged[pending[:split]]
                while not candidate_ids.startswith(common_ids):
                    common_ids = common_ids[:-4]
        return (
            common_ids,
            pending[sum(map(self._sizes.__getitem__, array("I", common_ids))) :],
        )

    def _merge(self, pending: bytes) -> bytes:
        """Encode pending bytes as at end of input: repeatedly merge the lowest-ranked pair, leftmost first."""
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[byte] for byte in pending]
        pair_ranks = [
            get_rank(pending[i : i + 2], _NO_MERGE) for i in range(len(parts) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return array("I", map(get_rank, parts)).tobytes()


def utf8_step(pending: bytes, byte: int) -> tuple[str, bytes]:
    """Advance an incremental UTF-8 decoder by one byte and return the decoded text and pending bytes.

    Byte ranges follow table 3-7 of the Unicode Standard. Each invalid sequence produces one U+FFFD.
    """
    if not pending:
        if 0xC2 <= byte <= 0xF4:
            return "", _SINGLE_BYTES[byte]
        return chr(byte) if byte < 0x80 else REPLACEMENT_CHAR, b""
    low, high = {
        b"\xe0": (0xA0, 0xBF),
        b"\xed": (0x80, 0x9F),
        b"\xf0": (0x90, 0xBF),
        b"\xf4": (0x80, 0x8F),
    }.get(pending, (0x80, 0xBF))
    if not low <= byte <= high:
        text, pending = utf8_step(b"", byte)
        return REPLACEMENT_CHAR + text, pending
    pending += _SINGLE_BYTES[byte]
    is_complete = len(pending) == 2 + (pending[0] >= 0xE0) + (pending[0] >= 0xF0)
    return (pending.decode(), b"") if is_complete else ("", pending)


class StreamingDecoder:
    """Incremental decoder from token IDs to text that buffers only an incomplete trailing character."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 100_000) -> None:
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._transitions = BoundedCache(self._read, max_transitions)
        initial_transitions = {
            token_id: self._read((b"", token_id)) for token_id in self._tokens
        }
        self._whole_characters = {
            token_id: text
            for token_id, (text, pending) in initial_transitions.items()
            if not pending
        }

    def decode(self, ids: Sequence[int | None]) -> str:
        """Return the joined output of `stream`, using a stateless fast path if no token leaves pending bytes."""
        try:
            return "".join(map(self._whole_characters.__getitem__, ids))
        except KeyError:
            return "".join(self.stream(ids))

    def stream(self, ids: Iterable[int | None]) -> Iterator[str]:
        """Yield the text completed by each ID. Unknown IDs and a truncated final character decode to U+FFFD."""
        pending = b""
        get_complete_text = self._whole_characters.get
        for token_id in ids:
            if pending or (text := get_complete_text(token_id)) is None:
                text, pending = self._transitions[pending, token_id]
            yield text
        if pending:
            yield REPLACEMENT_CHAR

    def _read(self, transition: tuple[bytes, int | None]) -> tuple[str, bytes]:
        (pending, token_id), output = transition, ""
        for byte in self._tokens.get(token_id, REPLACEMENT_CHAR.encode()):
            text, pending = utf8_step(pending, byte)
            output += text
        return output, pending
