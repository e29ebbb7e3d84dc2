"""Column builders shared by the operators."""

from equilake.functions.columns import (
    date_parts,
    iso_local_timestamp,
    json_double,
    json_field,
    json_integer,
    json_string,
    is_json_number,
    is_json_object,
    is_json_string,
    lenient_double,
    lenient_long,
    priority_rank,
    trading_session,
)
