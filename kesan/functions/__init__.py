"""Column -> Column functions: text casing and names, masks, derived
attributes and rule-driven standardisation. All run JVM-side."""

from kesan.functions.derive import (
    all_blank,
    cohort_year,
    email_domain,
    event_year,
    fill_zero,
    group_event_name,
    parse_rating,
    parse_timestamp,
    repair_sentinel,
    surrogate_key,
    week_start,
)
from kesan.functions.masking import mask_email, mask_keep, mask_name, mask_student_id
from kesan.functions.text import (
    event_name,
    event_title,
    initcap_delimited,
    normalize_text,
    sanitize_name,
    table_name_slug,
    title_case,
)

__all__ = [
    "all_blank", "cohort_year", "email_domain", "event_year", "fill_zero", "group_event_name",
    "parse_rating", "parse_timestamp", "repair_sentinel", "surrogate_key", "week_start",
    "mask_email", "mask_keep", "mask_name", "mask_student_id",
    "event_name", "event_title", "initcap_delimited", "normalize_text", "sanitize_name",
    "table_name_slug", "title_case",
]
