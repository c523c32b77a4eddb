"""A static range asymmetric numeral system (rANS) codec for token ids (Duda, 2013).

All blocks share one frequency table. Within a block, ids are interleaved round-robin across `LANES` coder states,
which share one stream of 32-bit words. Each block's checkpoint stores its states, word offset and id checksum, so it
can be decoded independently. Each step is vectorized with NumPy across all lanes and blocks.
"""

import zlib
from typing import NamedTuple

import numpy as np

from tableferry.llm.batches import lengths_to_offsets

LANES = 32
BLOCK_TOKENS = 1024 * LANES

TABLE_ENTRY = np.dtype([("token_id", "<u4"), ("frequency", "<u4")])
CHECKPOINT = np.dtype(
    [
        ("first_word", "<u8"),
        ("n_tokens", "<u4"),
        ("crc32", "<u4"),
        ("states", "<u8", LANES),
    ]
)
WORD_DTYPE = np.dtype("<u4")

# States stay in [2**31, 2**63), so renormalization never needs more than one word.
_STATE_LOWER_BOUND = 1 << 31
_SLOT_BITS_PER_SYMBOL = 5


class CorruptTokensError(ValueError):
    """Raised when stored tokens do not match their checksum."""


class CompressedTokens(NamedTuple):
    """Compressed token ids: the shared frequency table, one checkpoint per block, and the encoded word stream."""

    table: np.ndarray
    checkpoints: np.ndarray
    words: np.ndarray


def build_frequency_table(ids: np.ndarray) -> np.ndarray:
    """Return the distinct ids with frequencies normalized to be at least 1 and to sum to a power of two."""
    counts = np.bincount(ids)
    table = np.zeros(np.count_nonzero(counts), TABLE_ENTRY)
    if len(table):
        table["token_id"] = np.flatnonzero(counts)
        total = 1 << (len(table).bit_length() + _SLOT_BITS_PER_SYMBOL)
        scaled_cdf = (
            lengths_to_offsets(counts[counts > 0]) * (total - len(table)) // len(ids)
        )
        table["frequency"] = 1 + np.diff(scaled_cdf)
    return table


def compress(ids: np.ndarray, block_tokens: int = BLOCK_TOKENS) -> CompressedTokens:
    """Encode ids in independent blocks of `block_tokens`, which must be a multiple of `LANES`."""
    table = build_frequency_table(ids)
    checkpoints = np.zeros(-(-len(ids) // block_tokens), CHECKPOINT)
    if not len(ids):
        return CompressedTokens(table, checkpoints, np.zeros(0, WORD_DTYPE))
    frequencies, slot_starts, scale_bits = _compute_slot_ranges(table)
    # Pad the last block with a symbol of probability 1, which leaves the coder state unchanged.
    frequencies = np.append(frequencies, np.uint64(1 << scale_bits))
    slot_starts = np.append(slot_starts, np.uint64(0))
    id_to_symbol = np.zeros(int(table["token_id"][-1]) + 1, np.int32)
    id_to_symbol[table["token_id"]] = np.arange(len(table))
    n_steps = -(-min(len(ids), block_tokens) // LANES)
    symbols = np.full(len(checkpoints) * n_steps * LANES, len(table), np.int32)
    symbols[: len(ids)] = id_to_symbol[ids]
    symbols = symbols.reshape(len(checkpoints), n_steps, LANES)

    states = np.full((len(checkpoints), LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, WORD_DTYPE)
    is_emitted = np.empty(symbols.shape, bool)
    for step in reversed(range(n_steps)):
        frequency = frequencies.take(symbols[:, step])
        needs_renorm = states >> (63 - scale_bits) >= frequency
        words[:, step], is_emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), frequency
        )
        states = (
            (quotient << scale_bits) + remainder + slot_starts.take(symbols[:, step])
        )

    blocks = [
        ids[start : start + block_tokens] for start in range(0, len(ids), block_tokens)
    ]
    checkpoints["first_word"] = lengths_to_offsets(
        [np.count_nonzero(block) for block in is_emitted]
    )[:-1]
    checkpoints["n_tokens"] = [len(block) for block in blocks]
    checkpoints["crc32"] = [zlib.crc32(block.astype(WORD_DTYPE)) for block in blocks]
    checkpoints["states"] = states
    return CompressedTokens(table, checkpoints, words[is_emitted])


def decompress(compressed: CompressedTokens, blocks: slice = slice(None)) -> np.ndarray:
    """Decode only the selected blocks (all by default) to token ids, verifying each block's checksum."""
    checkpoints = compressed.checkpoints[blocks]
    if not len(checkpoints):
        return np.zeros(0, WORD_DTYPE)
    frequencies, slot_starts, scale_bits = _compute_slot_ranges(compressed.table)
    slot_to_symbol = np.repeat(
        np.arange(len(frequencies), dtype=np.int32), compressed.table["frequency"]
    )
    token_ids = compressed.table["token_id"].copy()
    words = np.append(compressed.words, np.uint32(0))
    states = checkpoints["states"].copy()
    last_read = checkpoints["first_word"].astype(np.int64)[:, None] - 1
    n_steps = -(-int(checkpoints["n_tokens"].max()) // LANES)

    ids = np.empty((len(checkpoints), n_steps, LANES), WORD_DTYPE)
    for step in range(n_steps):
        slots = states & ((1 << scale_bits) - 1)
        symbols = slot_to_symbol.take(slots.view(np.int64)).astype(np.int64)
        ids[:, step] = token_ids.take(symbols)
        states = (
            frequencies.take(symbols) * (states >> scale_bits)
            + slots
            - slot_starts.take(symbols)
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        word_offsets = last_read + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(word_offsets, mode="clip"), states
        )
        last_read = word_offsets[:, -1:]

    decoded = [
        block.ravel()[:size]
        for block, size in zip(ids, checkpoints["n_tokens"], strict=True)
    ]
    if [zlib.crc32(block) for block in decoded] != checkpoints["crc32"].tolist():
        raise CorruptTokensError("a block of tokens does not match its checksum")
    return np.concatenate(decoded)


def _compute_slot_ranges(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each symbol's slot count and first slot, and the number of bits in a slot index."""
    bounds = lengths_to_offsets(table["frequency"]).astype(np.uint64)
    return np.diff(bounds), bounds[:-1], int(bounds[-1]).bit_length() - 1
