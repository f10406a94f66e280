"""A keyed permutation of 0 .. n - 1 as a built-in expression: a Feistel network with cycle walking.

The network works on a grid of width x height cells, the smallest near-square one that holds n
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). A value that lands on one of the
fewer than sqrt(n) spare cells is enciphered again until it leaves them. A walk visits no cell twice,
so the number of spare cells is a proven bound on its length.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8


def permute_index(index: Column, n: int, seed: int) -> Column:
    """Where the permutation of 0 .. n - 1 with key `seed` sends `index`, which must lie in that range."""
    width = math.isqrt(max(n, 1) - 1) + 1
    height = -(-max(n, 1) // width)
    spare = width * height - n

    def one_round(cell: Column, number: Column) -> Column:
        left = integer_divide(cell, height)
        right = cell % height
        noise = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), number, right), F.lit(width)
        )
        return right * width + (left + noise) % width

    def encipher(cell: Column) -> Column:
        return F.aggregate(F.lit(list(range(ROUNDS))), cell, one_round)

    def walk(cell: Column) -> Column:
        steps = F.array_repeat(F.lit(True), F.when(cell < n, 0).otherwise(spare))
        return F.aggregate(
            steps, cell, lambda at, _: F.when(at < n, at).otherwise(encipher(at))
        )

    return F.transform(F.array(encipher(index.cast("long"))), walk)[0]


def integer_divide(value: Column, divisor: int) -> Column:
    """Integer division, exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor))
