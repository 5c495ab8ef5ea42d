"""Product code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service codes that are not products (postage, shipping, fees, adjustments, samples, gift cards).
SERVICE_CODES = ("POST", "SHIP", "FEE", "ADJ", "SAMPLE", "GIFTCARD")


def normalized_code(code: Column) -> Column:
    """Code with outer spaces removed and letters upper-cased."""
    return F.upper(F.trim(code))


def base_code(code: Column) -> Column:
    """Colour variants rolled up: a normalised code starting with five digits becomes those digits."""
    norm = normalized_code(code)
    return F.when(norm.rlike("^[0-9]{5}"), F.substring(norm, 1, 5)).otherwise(norm)


def is_credit_note(invoice_no: Column) -> Column:
    return invoice_no.startswith("C")


def is_adjustment(invoice_no: Column) -> Column:
    return invoice_no.startswith("A")
