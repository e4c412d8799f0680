"""Generate PII surrogates from a secret key and format them to match each mention."""

import hmac
import string
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.llm.documents import let
from martflow.llm.pii.checksums import iban, with_luhn_digit
from martflow.llm.pii.detection import KEY_PREFIX
from martflow.llm.pii.names import GIVEN_NAMES, CONSONANTS_AND_VOWELS, SURNAME_ENDING

# Each character is replaced with one from the same alphabet.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
SYMBOL = r"[\p{L}\p{N}]"
# After this many collisions, assume the format's value space is exhausted and lengthen surrogates.
FORMAT_PRESERVING_ATTEMPTS = 8


def given_name_surrogate(name: Column, key: str) -> Column:
    """Return the next name in a keyed cyclic permutation of names of the same script and gender.

    The permutation is one-to-one with no fixed points, so names never collide or map to themselves.
    """
    cycles = [
        sorted(names, key=lambda name: _hmac_digest(key, name))
        for names in GIVEN_NAMES.values()
    ]
    pairs = chain.from_iterable(zip(cycle, cycle[1:] + cycle[:1]) for cycle in cycles)
    return F.str_to_map(F.lit(",".join(map(":".join, pairs))))[name]


def generate_surrogate(
    kind: Column, identity: Column, attempt: Column, key: str
) -> Column:
    """Generate a surrogate identity of the same kind that varies with the key and attempt."""

    def derive_seed(*parts: Column) -> Column:
        inner = F.sha2(F.concat_ws("|", F.lit(_hmac_digest(key, "inner")), *parts), 256)
        return F.sha2(F.concat(F.lit(_hmac_digest(key, "outer")), inner), 256)

    extra_length = F.greatest(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, F.lit(0))
    padding = F.repeat(F.lit("0"), extra_length)

    def generate_for_kind(seed: Column) -> Column:
        # Share one scrambled value across kinds, then restore or fix the format-constrained parts.
        scrambled = _scramble(
            F.concat(F.substring_index(identity, "@", 1), padding), seed
        )
        domain = F.substring_index(identity, "@", -1)
        return let(
            scrambled,
            lambda value: F.when(
                kind == "email", _surrogate_email(value, domain, derive_seed(domain))
            )
            .when(
                kind == "secret", _surrogate_secret(F.concat(identity, padding), seed)
            )
            .when(
                kind == "iban",
                iban(F.left(identity, F.lit(2)), F.substr(value, F.lit(5))),
            )
            .when(
                kind == "card",
                with_luhn_digit(_overlay_prefix(F.left(identity, F.lit(2)), value)),
            )
            .when(
                kind == "national_id",
                _overlay_prefix(_pick_char(F.lit("12345"), seed, F.lit(-1)), value),
            )
            .when(
                kind == "phone",
                _overlay_prefix(_pick_char(F.lit("23456789"), seed, F.lit(-1)), value),
            )
            .when(
                kind == "ipv4",
                _surrogate_ipv4(identity, seed, keeps_widths=extra_length == 0),
            )
            .when(
                kind == "ipv6",
                _scramble(F.concat(identity, padding), seed, hexadecimal=True),
            )
            .otherwise(_surrogate_surname(identity, seed, extra_length)),
        )

    return let(derive_seed(kind, attempt, identity), generate_for_kind)


def rendered(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's separators, country code and letter case."""
    suffix = F.regexp_extract(F.lower(mention), SURNAME_ENDING, 0)
    return (
        F.when(kind.isin("secret", "ipv4", "given_name"), surrogate)
        .when(kind == "surname", F.initcap(F.concat(surrogate, suffix)))
        .otherwise(
            let(
                _extract_symbols(mention),
                lambda old: _replace_trailing_symbols(
                    mention, old, _extract_symbols(surrogate)
                ),
            )
        )
    )


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate alternating segments and replacements, starting with the first segment."""
    return F.array_join(
        F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _hmac_digest(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()


def _extract_symbols(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(SYMBOL), 0)


def _replace_trailing_symbols(mention: Column, old: Column, new: Column) -> Column:
    """Replace the trailing symbols of ``old`` with ``new``, preserving separators and case."""
    prefix = F.slice(old, 1, F.greatest(F.size(old) - F.size(new), F.lit(0)))
    cased_symbols = F.zip_with(
        F.concat(prefix, new),
        old,
        lambda a, b: F.when(b != F.lower(b), F.upper(a)).otherwise(a),
    )
    # If the surrogate is longer than the original, add the extra positions at the front.
    n_extra = F.greatest(F.size(new) - F.size(old), F.lit(0))
    separators = F.split(mention, SYMBOL)
    first = F.slice(separators, 1, 1)
    rest = F.slice(separators, 2, F.size(separators))
    return interleave(
        F.concat(first, F.array_repeat(F.lit(""), n_extra), rest), cased_symbols
    )


def _seeded_index(seed: Column, position: Column, n_values: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_values).cast("int")


def _pick_char(alphabet: Column, seed: Column, position: Column) -> Column:
    return F.substring(
        alphabet, _seeded_index(seed, position, F.length(alphabet)) + 1, 1
    )


def _scramble(text: Column, seed: Column, hexadecimal: Column | bool = False) -> Column:
    def replace_char(character: Column, position: Column) -> Column:
        alphabet = F.when(F.lit(hexadecimal) & character.between("a", "f"), "abcdef")
        for charset in ALPHABETS:
            alphabet = alphabet.when(F.contains(F.lit(charset), character), charset)
        alphabet = alphabet.when(character.rlike(SYMBOL), string.ascii_lowercase)
        return let(
            alphabet.otherwise(character),
            lambda chars: _pick_char(chars, seed, position),
        )

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _overlay_prefix(prefix: Column, text: Column) -> Column:
    return F.overlay(text, prefix, 1)


def _surrogate_email(local_part: Column, domain: Column, domain_seed: Column) -> Column:
    """Build a surrogate email, keeping the TLD. Addresses on one domain share a surrogate domain."""
    name = let(
        domain_seed,
        lambda seed: _scramble(F.regexp_replace(domain, "[^.]+$", ""), seed),
    )
    return F.concat(local_part, F.lit("@"), name, F.substring_index(domain, ".", -1))


def _surrogate_secret(secret: Column, seed: Column) -> Column:
    prefix = F.regexp_extract(secret, f"^(?:{KEY_PREFIX})", 0)
    return _overlay_prefix(prefix, _scramble(secret, seed, secret.rlike("^[0-9a-f]+$")))


def _surrogate_ipv4(address: Column, seed: Column, keeps_widths: Column) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        width = F.when(keeps_widths, F.length(octet)).otherwise(0)
        min_value = F.lit([1, 1, 10, 100])[width]
        n_values = F.lit([254, 9, 90, 155])[width]
        return (min_value + _seeded_index(seed, position, n_values)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _surrogate_surname(stem: Column, seed: Column, extra_syllables: Column) -> Column:
    """Generate alternating consonants and vowels in the stem's script, ending in a consonant."""
    alphabets = F.coalesce(
        *(
            F.when(stem.rlike(rf"\p{{Is{script}}}"), F.lit(list(s)))
            for script, s in CONSONANTS_AND_VOWELS.items()
        ),
        F.lit(list(CONSONANTS_AND_VOWELS["Latin"])),
    )
    n_syllables = (
        F.greatest(F.floor(F.length(stem) / 2).cast("int"), F.lit(2)) + extra_syllables
    )
    positions = F.sequence(F.lit(0), 2 * n_syllables)
    return let(
        alphabets,
        lambda charsets: F.array_join(
            F.transform(positions, lambda k: _pick_char(charsets[k % 2], seed, k)), ""
        ),
    )
