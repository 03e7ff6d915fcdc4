"""Column-level cleaning functions: ``Column -> Column``, built-ins only."""

from feedworks.functions.fires import (
    assemble_datetime,
    datetime_text,
    epoch_datetime_text,
    modis_level,
    modis_level_corrected,
    viirs_level,
)
from feedworks.functions.parsing import (
    clean_zip,
    grouped_int,
    lenient_int,
    null_outside,
    recode,
    recode_department,
    truncating_div,
    zip_department,
)

__all__ = [
    "assemble_datetime",
    "clean_zip",
    "datetime_text",
    "epoch_datetime_text",
    "grouped_int",
    "lenient_int",
    "modis_level",
    "modis_level_corrected",
    "null_outside",
    "recode",
    "recode_department",
    "truncating_div",
    "viirs_level",
    "zip_department",
]
