"""Fast base-2 exponentiation, the dominant cost of softmax.

NumPy only has a SIMD exp2 kernel for CPUs with AVX-512. On other CPUs it calls the C library once
per element, so a few passes of vectorised arithmetic are faster.
"""

import numpy as np
from numpy.lib.introspect import opt_func_info

_NUMPY_IS_FAST = any(
    not kernel["current"].startswith("baseline")
    for kernel in opt_func_info("^exp2$", "float32").get("exp2", {}).values()
)
# For f in [-1/2, 1/2], approximate 2^f as (e + f) / (e - f), with e = _CONSTANT + _QUADRATIC * f^2.
_CONSTANT, _QUADRATIC = 2.885408, 0.115236
_MANTISSA_BITS = 23
# Elements per chunk, sized so that a chunk and its temporaries fit in the CPU cache.
_PART = 1 << 15


def exp2_in_place(values: np.ndarray) -> np.ndarray:
    """Compute 2^x in place. Requires a contiguous array of exponents in [-125, 125]."""
    if _NUMPY_IS_FAST or values.dtype != np.float32:
        return np.exp2(values, out=values)
    return exp2_by_arithmetic(values)


def exp2_by_arithmetic(values: np.ndarray) -> np.ndarray:
    """Approximate 2^x in place for a float32 array, to a relative error of 1e-6."""
    flat = values.reshape(-1)
    for start in range(0, len(flat), _PART):
        chunk = flat[start : start + _PART]
        integer_part = np.rint(chunk)
        chunk -= integer_part
        even_terms = np.square(chunk)
        even_terms *= _QUADRATIC
        even_terms += _CONSTANT
        denominator = even_terms - chunk
        chunk += even_terms
        chunk /= denominator
        # Add the integer part directly to the float's exponent bits.
        integer_part *= 1 << _MANTISSA_BITS
        bits = chunk.view(np.int32)
        bits += integer_part.astype(np.int32)
    return values
