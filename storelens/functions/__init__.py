"""Column expressions shared by every operator."""

from storelens.functions.expressions import (
    blank_to,
    count_from_text,
    is_plain_count,
    is_plain_hour,
    local_date,
    local_hour,
    local_micros,
    net_amount,
    path_key,
    product_path,
    rate,
    units,
)
