"""Tests for shuffle volume when generating item recommendations."""

from datetime import date

from larder.mining.recommendations import recommend
from larder.operators.lookup import BROADCAST_SETTING
from tests.support.traffic import SHOP_LINES, make_synthetic_star, shuffled_bytes


def test_candidates_are_shuffled_as_numeric_ids(spark, setting):
    def check_recommendation_count() -> None:
        assert (
            len(
                recommend(
                    make_synthetic_star(spark).basket_lines, date(2024, 3, 1)
                ).collect()
            )
            == 8000
        )

    setting(BROADCAST_SETTING, "1k")
    assert shuffled_bytes(spark, check_recommendation_count) < 600 * SHOP_LINES
