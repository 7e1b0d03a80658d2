"""Score and select sites for new sensors, prioritizing polluted cells with poor coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from sensorgrid.functions.numbers import round_float_noise
from sensorgrid.operators.imputation import min_max_scale
from sensorgrid.operators.neighborhood import CELL_KEY, RADIUS, convolve
from sensorgrid.operators.selection import (
    SITE_COLUMNS,
    SpacingConstraint,
    candidate_sort_order,
    select_sites,
)
from sensorgrid.plans.siting.summary import COVERAGE_RADIUS, weekly_cell_summary
from sensorgrid.runtime import materialize, create_local_df
from sensorgrid.scope import STUDY_REGION, Box, Grid, Region
from sensorgrid.sources.requests import STATUS_OK, parse_requests
from sensorgrid.sources.tables import read_raw_table

# Score component weights, and the minimum distance between recommended sites (about 2 km).
SCORE_WEIGHTS = {"preds_scaled": 0.8, "lonely_scaled": 0.2}
SPACING_DEGREES = 0.02


def score_cells(summary: DataFrame, box: Box) -> DataFrame:
    """Score the cells within `box` from 0 to 1, scaling both components over the full summary."""
    scaled = min_max_scale(
        summary, preds_scaled=col("preds"), lonely_scaled=1 - col("robust_lonely")
    )
    score_exprs = {name: col(name) for name in SCORE_WEIGHTS}
    score_exprs["score"] = sum(
        weight * col(name) for name, weight in SCORE_WEIGHTS.items()
    )
    rounded = [
        round_float_noise(expr).alias(name) for name, expr in score_exprs.items()
    ]
    return scaled.where(box.holds()).select(*CELL_KEY, "lat", "lon", *rounded)


def answer_requests(
    requests: DataFrame,
    scored_cells: DataFrame,
    grid: Grid,
    spacing: float = SPACING_DEGREES,
) -> DataFrame:
    """Select sites for each valid parsed request, `spacing` degrees apart where possible."""
    valid_requests = requests.where(col("status") == STATUS_OK).drop("status")
    sites = select_sites(
        valid_requests,
        scored_cells,
        SpacingConstraint(spacing, grid.cells_within(spacing)),
    )
    return sites.select("request_id", "pick", "n_candidates", *SITE_COLUMNS, "spacing")


def select_sites_greedily(summary: DataFrame, box: Box, n_sites: int) -> DataFrame:
    """Repeatedly select the top-scoring cell, add the coverage of a sensor there and rescore.

    Coverage is linear in the sensors, so only the new sensor's contribution is convolved and added.
    """
    cells = summary.select(*CELL_KEY, "lat", "lon", "preds", "robust_lonely")
    sites, is_available = [], lit(True)
    while len(sites) < n_sites:
        cells = materialize(cells)
        best = (
            score_cells(cells, box)
            .where(is_available)
            .select(SITE_COLUMNS)
            .orderBy(candidate_sort_order())
            .first()
        )
        if best is None:
            break
        sites.append((len(sites) + 1, *best))
        chebyshev_distance = greatest(
            F.abs(col("x") - best.x), F.abs(col("y") - best.y)
        )
        is_available &= chebyshev_distance > 0
        with_gain = cells.withColumn("gain", (chebyshev_distance <= RADIUS).cast("int"))
        cells = (
            convolve(with_gain, "gain", COVERAGE_RADIUS, "more")
            .withColumn("robust_lonely", col("robust_lonely") + col("more"))
            .select(cells.columns)
        )
    schema = "pick int, x int, y int, lat double, lon double, score double"
    return create_local_df(summary.sparkSession, sites, schema)


def validate_map_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw map requests and parse their bounding box corners into coordinates."""
    return parse_requests(read_raw_table(spark, data_dir, "map_requests"))


def placement_scores(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Score every land cell as a candidate site for a new sensor."""
    return score_cells(
        materialize(weekly_cell_summary(spark, data_dir, region=region)), region.box
    )


def recommend_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    spacing: float = SPACING_DEGREES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Recommend the top cells in each request's viewport, halving the minimum spacing as needed."""
    scored_cells = placement_scores(spark, data_dir, region=region)
    requests = validate_map_requests(spark, data_dir)
    return answer_requests(requests, scored_cells, region.grid, spacing).drop(
        "n_candidates", "spacing"
    )


def top_sites(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Return the top cells in each request's viewport, with no spacing constraint."""
    return recommend_sites(spark, data_dir, spacing=0.0, region=region)


def recommend_sites_rescored(
    spark: SparkSession,
    data_dir: str,
    *,
    n_sites: int = 5,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Select sites for the whole region one at a time, recomputing coverage after each."""
    return select_sites_greedily(
        weekly_cell_summary(spark, data_dir, region=region), region.box, n_sites
    )
