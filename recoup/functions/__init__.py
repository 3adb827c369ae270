"""Column helpers and the distributed exact ``ntile``."""

from recoup.functions.numeric import cents, half_away_cents, int_div, to_money
from recoup.functions.ntile import bucket_of, ntile

__all__ = ["cents", "half_away_cents", "int_div", "to_money", "bucket_of", "ntile"]
