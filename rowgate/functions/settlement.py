"""Settlement formulas of a bet: what it should have paid and what the house kept.

| bet_result | stake_type     | expected payout      | expected house return   |
| ---------- | -------------- | -------------------- | ----------------------- |
| no-return  | cash           | 0                    | stake                   |
| no-return  | bonus          | 0                    | 0                       |
| return     | cash           | stake * price        | stake - expected payout |
| return     | bonus          | stake * (price - 1)  | -expected payout        |
| no-return  | other or NULL  | 0                    | NULL                    |
| other      | any            | NULL                 | NULL                    |

Arithmetic is IEEE double in the order written, so infinities carry through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.checks import one_of


def expected_payout(stake: str, price: str, stake_type: str, result: str) -> Column:
    """Recomputed payout to the customer."""
    st, res = F.col(stake_type), F.col(result)
    return (
        F.when(res == "no-return", F.lit(0.0))
        .when((res == "return") & (st == "cash"), F.col(stake) * F.col(price))
        .when((res == "return") & (st == "bonus"), F.col(stake) * (F.col(price) - F.lit(1.0)))
    )


def expected_house_return(stake: str, payout: Column, stake_type: str, result: str) -> Column:
    """Recomputed house profit or loss, from the stake and the expected payout."""
    st, res = F.col(stake_type), F.col(result)
    return (
        F.when((res == "no-return") & (st == "cash"), F.col(stake))
        .when((res == "no-return") & (st == "bonus"), F.lit(0.0))
        .when((res == "return") & (st == "cash"), F.col(stake) - payout)
        .when((res == "return") & (st == "bonus"), -payout)
    )


def formulas_apply(
    stake: str, price: str, stake_type: str, result: str, stake_types, results
) -> Column:
    """Whether the settlement formulas are checked for a bet: stake and odds are
    present and both labels are allowed. Stake and odds need not be in range."""
    return (
        F.col(stake).isNotNull()
        & F.col(price).isNotNull()
        & one_of(stake_type, stake_types)
        & one_of(result, results)
    )
