"""Default thresholds and names shared by the operators.

A review is positive at four stars or more. A customer is dense with 3 to 50 distinct
positively reviewed products: fewer is too sparse to learn from, more looks like a bot.
Trusted reviews additionally need at least 3 distinct products, a verified share above
one half and more than three stars.
"""

POSITIVE_MIN_RATING = 4
DENSE_FLOOR = 3
DENSE_CEILING = 50
TRUSTED_MIN_PRODUCTS = 3
TRUSTED_MIN_PURCHASE_RATE = 0.5
TRUSTED_MIN_RATING_EXCLUSIVE = 3
VERIFIED_FLAG = "Y"

DEFAULT_CATEGORY = "Film_Discs"
DEFAULT_SOURCE = "Recorded_Music"
DEFAULT_TARGET = "Film_Discs"
DEFAULT_SEED = 42
