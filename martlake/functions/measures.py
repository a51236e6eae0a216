"""Exact decimal arithmetic for money measures and report ratios.

Every ratio in the reports is rounded half up to 2 places and is NULL on a
zero or missing divisor. Rounding a decimal quotient that Spark has already
rounded to 6 places can differ from rounding the exact quotient, so ratios
are formed from integer units and divided exactly.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(14,2)"


def hundredth() -> Column:
    """The decimal literal 0.01 (multiplying by it keeps decimal arithmetic exact)."""
    return F.lit(Decimal("0.01"))


def _units(col: Column, scale: int) -> Column:
    """The value of ``col`` as an integer number of 10^-scale units, decimal(38,0)."""
    if scale:
        col = col * F.lit(10**scale)
    return col.cast("decimal(38,0)")


def _exact_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals, without intermediate rounding."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def ratio(num: Column, den: Column, num_scale: int = 2, den_scale: int = 2,
          times: int = 1, out_type: str = RATIO_TYPE) -> Column:
    """round_half_up(num / den * times, 2); NULL when den is 0 or either side is NULL.

    ``num_scale`` and ``den_scale`` are the decimal places of the inputs
    (2 for money, 0 for counts).
    """
    # Result in hundredths is P / Q for integers P and Q.
    p = _units(num, num_scale) * F.lit(times * 100 * 10**den_scale)
    q = _units(den, den_scale) * F.lit(10**num_scale)
    q = F.when(q != 0, q)
    mag = _exact_quotient(F.abs(p) * 2 + F.abs(q), F.abs(q) * 2)
    signed = F.when((p < 0) != (q < 0), -mag).otherwise(mag)
    return (signed * hundredth()).cast(out_type)


def pct(num: Column, den: Column, num_scale: int = 2, den_scale: int = 2) -> Column:
    """Percentage num / den × 100, half up to 2 places."""
    return ratio(num, den, num_scale, den_scale, times=100)


def mean2(total: Column, count: Column, scale: int = 2) -> Column:
    """Plain mean total / count of a 2-place decimal, half up to 2 places."""
    return ratio(total, count, num_scale=scale, den_scale=0)


def round_money(col: Column, out_type: str) -> Column:
    """Round half up to 2 places and cast to the stored money type."""
    return F.round(col, 2).cast(out_type)


def sale_measures(unit_price: Column, quantity: Column, discount_pct: Column,
                  margin_pct: Column) -> dict[str, Column]:
    """Discount amount, net revenue and gross profit of a sale line.

    In order, each rounded half up to 2 places in exact decimal arithmetic:
    discount = price × qty × pct / 100; net = price × qty − discount;
    profit = net × margin / 100 (margin is a share of revenue here).
    """
    gross = unit_price * quantity.cast("decimal(10,0)")
    discount = round_money(gross * discount_pct * hundredth(), "decimal(10,2)")
    net = round_money(gross - discount, "decimal(12,2)")
    profit = round_money(net * margin_pct * hundredth(), "decimal(12,2)")
    return {"discount_amount": discount, "net_revenue": net, "gross_profit": profit}
