"""Column expressions: ``Column -> Column`` functions built only from Spark's own expressions,
so every one of them stays inside whole-stage code generation."""

from custlens.functions.cleaning import (
    age_from_birth,
    age_group,
    channel_type,
    country_label,
    customer_id_from_reference,
    net_sales,
    normalize_customer_id,
    null_to_empty,
    salutation_text,
    source_name,
    valid_date,
)
from custlens.functions.periods import five_start, half_year_start, two_start
from custlens.functions.scoring import (
    bin_score,
    mf_score,
    rfm_segment,
    simple_segment,
    weighted,
)
from custlens.functions.contact import email_is_valid, trimmed_lower

__all__ = [
    "age_from_birth",
    "age_group",
    "bin_score",
    "channel_type",
    "country_label",
    "customer_id_from_reference",
    "email_is_valid",
    "five_start",
    "half_year_start",
    "mf_score",
    "net_sales",
    "normalize_customer_id",
    "null_to_empty",
    "rfm_segment",
    "salutation_text",
    "simple_segment",
    "source_name",
    "trimmed_lower",
    "two_start",
    "valid_date",
    "weighted",
]
