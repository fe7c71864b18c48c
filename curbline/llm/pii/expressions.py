"""SQL expression builders for per-row array and string operations."""


def let_sql(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(array_expr: str, op_template: str) -> str:
    """Return SQL for the running sums or maxima of non-negative integers, given an ``op_template`` such as ``{} + {}``.

    Appending to an array copies it, so this uses a stride-doubling scan instead (Hillis and Steele, 1986).
    """
    step = op_template.format(
        "latest", "coalesce(get(so_far, place - shiftleft(1, doubling)), 0)"
    )
    stride_exponents = "sequence(0, int(log2(greatest(size(numbers), 1))))"
    scan = f"aggregate({stride_exponents}, numbers, (so_far, doubling) -> transform(so_far, (latest, place) -> {step}))"
    return let_sql("numbers", array_expr, scan)


def count_chars_sql(char_class: str, text_expr: str) -> str:
    """Return SQL that counts the characters in ``text_expr`` matching the regex class ``[char_class]``."""
    return f"length(regexp_replace({text_expr}, '[^{char_class}]+', ''))"


def luhn_remainder_sql(text_expr: str) -> str:
    """Return SQL for the Luhn sum of the digits in ``text_expr`` modulo 10, which is 0 for a valid card number."""
    digits = f"regexp_extract_all(reverse({text_expr}), '[0-9]', 0)"
    digit_value = (
        "int(if(nth % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))"
    )
    return f"aggregate(transform({digits}, (digit, nth) -> {digit_value}), 0, (total, worth) -> total + worth) % 10"
