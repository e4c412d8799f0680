"""Check digits for card and bank account numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.llm.documents import let


def with_luhn_digit(number: Column) -> Column:
    """Replace the last digit with a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "123456789", "246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(payload: Column) -> Column:
        terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.concat(payload, F.pmod(-total, 10).cast("string"))

    return let(F.regexp_replace(number, ".$", ""), append_check_digit)


def iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 13616 check digits from a country code and account number."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
