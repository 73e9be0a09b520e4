"""Business parameters of the interest product, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class InterestPolicy:
    """Parameters shared by every interest operator.

    min_balance:   a balance must be strictly above this to earn interest.
    min_gap_days:  coded rule: days since the previous active day must reach this.
    day_basis:     business days per year used to turn an annual rate into a daily one.
    money_scale:   decimal places of money.
    rate_scale:    decimal places kept of the daily rate in exact decimal pricing.
    idle_hours:    documented rule: hours without movement before a balance earns.
    currency:      the wallet currency.
    payout_type:   transaction type of posted interest.
    payout_prefix: prefix of payout transaction ids (``prefix + user + '_' + yyyyMMdd``).
    """

    min_balance: Decimal = Decimal("100")
    min_gap_days: int = 1
    day_basis: int = 252
    money_scale: int = 2
    rate_scale: int = 12
    idle_hours: float = 24.0
    currency: str = "BRL"
    payout_type: str = "INTEREST_CREDIT"
    payout_prefix: str = "cdi_"


DEFAULT_POLICY = InterestPolicy()
