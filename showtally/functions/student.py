"""Critical values of Student's t distribution."""

import math
from functools import cache
from statistics import NormalDist

# At or above this many degrees of freedom, the Cornish-Fisher expansion is accurate to 1e-10.
_TABULATED_DEGREES = 200


@cache
def critical_value_sql(degrees: str, confidence: float) -> str:
    """Build SQL for the two-sided critical t value at ``confidence``; null if ``degrees`` is 0."""
    cases = (
        f"WHEN {n} THEN {_critical_value(n, confidence):.17e}"
        for n in range(1, _TABULATED_DEGREES)
    )
    # The coefficients of the Cornish-Fisher expansion.
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    terms = (
        f"{value:.17e} / pow({degrees}, {power})"
        for power, value in enumerate(coefficients)
    )
    return f"""CASE WHEN {degrees} >= {_TABULATED_DEGREES} THEN {" + ".join(terms)}
                    ELSE CASE {degrees} {" ".join(cases)} END END"""


def _critical_value(degrees: int, confidence: float) -> float:
    low, high = 0.0, math.pi / 2
    while low < (angle := (low + high) / 2) < high:
        low, high = (
            (angle, high)
            if _central_probability(degrees, angle) < confidence
            else (low, angle)
        )
    return math.sqrt(degrees) * math.tan(angle)


def _central_probability(degrees: int, angle: float) -> float:
    """Compute P(|t| < sqrt(degrees) * tan(angle)) as a finite series."""
    is_odd, cosine = degrees % 2, math.cos(angle)
    total = 0.0
    term = math.sin(angle) * cosine**is_odd
    for power in range(is_odd, degrees - 1, 2):
        total += term
        term *= cosine**2 * (power + 1) / (power + 2)
    return (angle + total) * 2 / math.pi if is_odd else total
