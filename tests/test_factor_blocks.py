"""Factor blocks per side."""

from starling.operators.als import factor_blocks


def test_factor_blocks_follow_the_number_of_ratings():
    assert [factor_blocks(n) for n in (0, 7_000_000, 44_000_000, 10**12)] == [10, 10, 11, 1000]
