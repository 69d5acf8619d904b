"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

A text is hashed by evaluating its code points as a polynomial at a fixed base, under two prime
moduli. Once all prefix hashes are precomputed, any span can be hashed in constant time, and the
first mismatch between two texts can be found by binary search.

A *fingerprint* is a compact, storable subset of that array: the text length, the full-text hash,
and the prefix hashes at ``PREFIX_LENGTHS``, which grow geometrically by about one eighth per step.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.columns import expand_struct
from sensorlake.llm.text_arrays import to_code_points, each_text, limit_arrow_batch_size
from sensorlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The two largest primes below 2^31, each paired with an arbitrary base larger than any code point.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_247, 1_664_525_003)

_BLOCK_SIZE = 2**14
_HASH_DTYPE = np.dtype(">u4")


def _build_prefix_lengths() -> np.ndarray:
    lengths = [1]
    while lengths[-1] < 2**31:
        lengths.append(lengths[-1] + 1 + lengths[-1] // 8)
    return np.array(lengths)


PREFIX_LENGTHS = _build_prefix_lengths()


class PowerTable:
    """Precomputed powers of the bases and their modular inverses, reusable across texts."""

    def __init__(self) -> None:
        self.rising = [
            self._table(base, modulus) for base, modulus in zip(BASES, MODULI)
        ]
        self._falling = [
            self._table(pow(base, -1, modulus), modulus).tolist()
            for base, modulus in zip(BASES, MODULI)
        ]

    @staticmethod
    def _table(base: int, modulus: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < _BLOCK_SIZE:
            powers = np.concatenate(
                [powers, powers * pow(base, len(powers), modulus) % modulus]
            )
        return powers

    def inverse(self, mod_index: int, exponent: int) -> int:
        """Return the inverse power that shifts a span's hash from offset ``exponent`` to 0."""
        if exponent < _BLOCK_SIZE:
            return self._falling[mod_index][exponent]
        return pow(BASES[mod_index], -exponent, MODULI[mod_index])


class PrefixHashes:
    """Hashes of every prefix of a text. Offsets are measured in code points."""

    def __init__(self, text: str, powers: PowerTable | None = None):
        self._powers = powers or PowerTable()
        self._prefixes = np.zeros((len(MODULI), len(text) + 1), np.uint32)
        for start in range(0, len(text), _BLOCK_SIZE):
            # Add 1 so that trailing NUL characters change the hash.
            coeffs = to_code_points(text[start : start + _BLOCK_SIZE]) + np.uint64(1)
            for mod_index, (base, modulus) in enumerate(zip(BASES, MODULI)):
                terms = coeffs * self._powers.rising[mod_index][: len(coeffs)]
                sums = _reduce_modulo(
                    np.cumsum(_reduce_modulo(terms, modulus)), modulus
                )
                if start:
                    shifted = (
                        sums * pow(base, start, modulus)
                        + self._prefixes[mod_index, start]
                    )
                    sums = _reduce_modulo(shifted, modulus)
                self._prefixes[mod_index, start + 1 : start + 1 + len(coeffs)] = sums

    def __len__(self) -> int:
        return self._prefixes.shape[1] - 1

    def span_hash(self, start: int, length: int) -> int:
        """Return the 62-bit hash of a span, which depends only on its content, not its offset."""
        if not 0 <= start <= start + length <= len(self):
            raise IndexError(f"no span of {length} at {start} in a text of {len(self)}")
        value, prefix_hash = 0, self._prefixes.item
        for mod_index, modulus in enumerate(MODULI):
            difference = prefix_hash(mod_index, start + length) - prefix_hash(
                mod_index, start
            )
            value = (
                value << 31
                | difference * self._powers.inverse(mod_index, start) % modulus
            )
        return value

    def spans_equal(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Return whether both texts have the same ``length`` characters at the given offsets."""
        return self.span_hash(start, length) == other.span_hash(other_start, length)

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> int:
        """Return the common prefix length from the given offsets; 0 if either is out of bounds."""
        if start < 0 or other_start < 0:
            return 0
        limit = min(len(self) - start, len(other) - other_start)
        return _find_longest_match(
            limit, lambda n: self.spans_equal(start, other, other_start, n)
        )

    def fingerprint(self) -> str:
        """Serialize the length, full-text hash and proper prefix hashes at ``PREFIX_LENGTHS``."""
        lengths = PREFIX_LENGTHS[: PREFIX_LENGTHS.searchsorted(len(self))]
        encoded = base64.b64encode(
            self._prefixes[0, lengths].astype(_HASH_DTYPE).tobytes()
        ).decode()
        return f"{len(self)}:{self.span_hash(0, len(self)):016x}:{encoded}"


def _reduce_modulo(values: np.ndarray, modulus: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the modulo operator.
    values -= values // modulus * modulus
    return values


def _find_longest_match(limit: int, is_match: Callable[[int], bool]) -> int:
    """Binary search for the longest match up to ``limit``, assuming all shorter lengths match."""
    return bisect_left(
        range(1, limit + 1), True, key=lambda length: not is_match(length)
    )


def prefix_similarity(fingerprint: str, other: str) -> float:
    """Estimate from two fingerprints the common prefix length as a fraction of the longer text.

    The result is 1 only for identical texts. It is a lower bound on the true fraction, with a
    relative error of at most 1/9.
    """
    if fingerprint == other:
        return 1.0
    (length, hashes), (other_length, other_hashes) = _parse_fingerprint(
        fingerprint
    ), _parse_fingerprint(other)
    num_comparable = min(len(hashes), len(other_hashes))
    num_matches = _find_longest_match(
        num_comparable, lambda n: hashes[n - 1] == other_hashes[n - 1]
    )
    return (
        PREFIX_LENGTHS.item(num_matches - 1) / max(length, other_length)
        if num_matches
        else 0.0
    )


def _parse_fingerprint(fingerprint: str) -> tuple[int, list[int]]:
    """Return the text length and the prefix hashes at ``PREFIX_LENGTHS``.

    The full text counts as a prefix if its length is one of ``PREFIX_LENGTHS``.
    """
    length_str, full_hash, encoded = fingerprint.split(":")
    hashes = np.frombuffer(base64.b64decode(encoded), _HASH_DTYPE).tolist()
    if PREFIX_LENGTHS[len(hashes)] == int(length_str):
        hashes.append(int(full_hash, 16) >> 31)
    return int(length_str), hashes


def with_fingerprints(docs: DataFrame, /, **other_columns: str) -> DataFrame:
    """Add the ``fingerprint`` of the full ``text`` and compare it with other text columns.

    Each ``name="column"`` argument adds ``name_fingerprint``, ``near_name`` (the
    ``prefix_similarity`` of the two fingerprints) and ``name_prefix`` (the exact common prefix
    length). Null text is treated as empty. Rows are processed independently, so duplicates are
    preserved and no shuffle is needed.
    """
    fields = {"fingerprint": "string"}
    for name in other_columns:
        fields |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}
        fields |= {f"{name}_prefix": "long"}

    def fingerprint_row(powers: PowerTable, text: str, *other_texts: str) -> dict:
        hashes = PrefixHashes(text, powers)
        values = [hashes.fingerprint()]
        for other in (PrefixHashes(other_text, powers) for other_text in other_texts):
            fingerprint = other.fingerprint()
            prefix_length = hashes.common_extension(0, other, 0)
            values += (
                fingerprint,
                prefix_similarity(values[0], fingerprint),
                prefix_length,
            )
        return dict(zip(fields, values))

    @F.arrow_udf(", ".join(f"`{name}` {dtype}" for name, dtype in fields.items()))
    def fingerprint_udf(*columns: pa.Array) -> pa.Array:
        powers = PowerTable()
        return pa.array(
            [fingerprint_row(powers, *texts) for texts in zip(*map(each_text, columns))]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return expand_struct(docs, fingerprint_udf("text", *other_columns.values()))


def with_common_extension(pairs: DataFrame) -> DataFrame:
    """Add ``extension``, the longest common extension of ``text`` and ``other_text``.

    This is the length of the longest span that is equal in ``text`` at ``start`` and in
    ``other_text`` at ``other_start``. Null text is treated as empty, and a null or out-of-bounds
    offset gives 0.
    """

    @F.arrow_udf("long")
    def extension_udf(
        texts: pa.Array, starts: pa.Array, other_texts: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        powers = PowerTable()
        offsets = (
            column.fill_null(-1).to_pylist() for column in (starts, other_starts)
        )
        lengths = [
            PrefixHashes(text, powers).common_extension(
                start, PrefixHashes(other, powers), other_start
            )
            for text, other, start, other_start in zip(
                each_text(texts), each_text(other_texts), *offsets
            )
        ]
        return pa.array(lengths, pa.int64())

    limit_arrow_batch_size(pairs.sparkSession)
    return pairs.withColumn(
        "extension", extension_udf("text", "start", "other_text", "other_start")
    )
