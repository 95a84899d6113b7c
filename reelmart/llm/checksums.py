"""Checksum validators that distinguish real credentials from false positives."""

import hashlib
import string
import zlib
from functools import reduce

# The standard alphabet of each encoding, ordered by digit value.
BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients of the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _value(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32(token: str) -> bool:
    """Check that a ``prefix_body`` token ends in the six-digit Base62 CRC-32 of the rest of its body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _value(body[-6:], BASE62_ALPHABET)


def has_base58check(key: str) -> bool:
    """Check that the last four decoded bytes equal the first four bytes of the payload's double SHA-256."""
    value = _value(key, BASE58_ALPHABET)
    leading_zeros = len(key) - len(key.lstrip(BASE58_ALPHABET[0]))
    decoded = value.to_bytes(leading_zeros + (value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_bech32(key: str) -> bool:
    """Check that a ``<prefix>1<data>`` key has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    expanded_prefix = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    checksum = 1
    for value in (*expanded_prefix, *map(BECH32_ALPHABET.index, data)):
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1
