"""Extract the available seasons from a tournament page's season selector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, struct, transform, when

from pitchlake.functions.binding import with_column_once
from pitchlake.functions.html import collapse_white_space, extract_select_options
from pitchlake.functions.urls import DEFAULT_SITE, SEASON, Site
from pitchlake.schemas import BODY_KEY

# Seasons that started before this year are not collected.
FIRST_YEAR = 2013


def season_choices(page: Column) -> Column:
    """Parse the season selector into ``array<struct<season_id, start_year, verdict>>``.

    ``verdict`` is 'failed' if the id or year cannot be parsed, 'too_old' if the season started
    before ``FIRST_YEAR``, and 'kept' otherwise. Returns null if the page has no selector.
    """

    def parse_option(option: Column) -> Column:
        season_id = regexp_extract(option["value"], r"Seasons/([^/]*+)", 1)
        label = collapse_white_space(option["label"])
        year = regexp_extract(label, r"^ ?([+-]?[0-9]++) ?(?:/|\z)", 1).try_cast("int")
        status = (
            when((season_id == "") | year.isNull(), "failed")
            .when(year < FIRST_YEAR, "too_old")
            .otherwise("kept")
        )
        return struct(
            when(season_id != "", season_id).alias("season_id"),
            year.alias("start_year"),
            status.alias("verdict"),
        )

    return transform(extract_select_options(page, "seasons"), parse_option)


def extract_season_options(
    bodies_df: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return one row per selector option for each captured season page."""
    pages_df = bodies_df.filter(site.is_kind(col("url"), SEASON))
    return (
        with_column_once(pages_df, "choices", season_choices(col("body")))
        .select(*BODY_KEY, "choices")
        .distinct()
        .selectExpr(*BODY_KEY, "posexplode(choices) AS (option_pos, choice)")
        .select(*BODY_KEY, "option_pos", "choice.*")
    )
