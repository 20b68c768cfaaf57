"""A pipeline run over one input folder.

``Pipeline`` wires the operators into the stage graph of the product:

    raw -> clean -+-> hotspots -> geo enrichment -> CII -+-> EPI, relief, speeds, modes
                  +-> station priority, profiles         +-> alerts, sensitivity
                  +-> hourly counts -> features -> model -> forecast -> schedule

Each stage that several jobs read is written once to the stage store and read
back, so a session that runs many jobs computes it once and later stages start
from Parquet instead of a long lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import clean as clean_ops
from curbside.operators import features as feat
from curbside.operators import forecast as fc
from curbside.operators import geo, hotspots, profiles, scoring, spatial, stations
from curbside.sources import stages
from curbside.sources.stages import StageStore
from curbside.sources.tables import read_geo_attributes, read_geo_incoming, read_violations, table_path

FORECAST_TOP = 20
SCHEDULE_TOP = 5
# Names a resumable run: its stages survive the session and are reused on restart.
RUN_CONF = "spark.curbside.run"


class Pipeline:
    """Memoised stage tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, store: StageStore | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        run = spark.conf.get(RUN_CONF, None) or None
        self.store = store or StageStore.for_input(spark, self.data_dir, run=run)
        self._memo: dict[str, object] = {}

    # -- plumbing -----------------------------------------------------------
    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def stage(self, name: str, build: Callable[[], DataFrame], persist: bool = True) -> DataFrame:
        """A memoised stage, written to the store when ``persist``."""
        if name not in self._memo:
            self._memo[name] = self.store.table(name, build) if persist else build()
        return self._memo[name]

    # -- inputs -------------------------------------------------------------
    def raw(self) -> DataFrame:
        return self.stage("raw", lambda: read_violations(self.spark, self.path("violations")), persist=False)

    def geo_stored(self) -> DataFrame:
        return self.stage(
            "geo_stored", lambda: read_geo_attributes(self.spark, self.path("geo_attributes")), persist=False
        )

    # -- cleaning and hotspots ---------------------------------------------
    def clean(self) -> DataFrame:
        return self.stage("parking_clean", lambda: clean_ops.clean_violations(self.raw()))

    def midblock(self) -> DataFrame:
        return clean_ops.midblock_located(self.clean())

    def dbscan_coordinates(self) -> DataFrame:
        """Cluster label and core flag per distinct mid-block coordinate."""
        pts = self.midblock().select("id", "latitude", "longitude")
        return self.stage("dbscan_coordinates", lambda: spatial.dbscan_coordinates(pts))

    def dbscan_labels(self) -> DataFrame:
        pts = self.midblock().select("id", "latitude", "longitude")
        return pts.join(self.dbscan_coordinates(), ["latitude", "longitude"]).select(
            "id", "latitude", "longitude", "label", "is_core"
        )

    def cluster_profiles(self) -> DataFrame:
        rows = self.midblock().join(self.dbscan_coordinates().select("latitude", "longitude", "label"),
                                    ["latitude", "longitude"])
        return hotspots.cluster_profiles(rows)

    def hotspots(self) -> DataFrame:
        def build():
            named = hotspots.profile(clean_ops.named_located(self.clean()), "junction_name")
            return hotspots.assemble_hotspots(named, self.cluster_profiles())

        return self.stage("hotspots", build)

    def enriched(self) -> DataFrame:
        return self.stage("hotspots_geo_enriched", lambda: geo.enrich_hotspots(self.hotspots(), self.geo_stored()))

    # -- stations -----------------------------------------------------------
    def station_priority(self) -> DataFrame:
        return self.stage(
            "enforcement_priority", lambda: stations.station_priority(stations.station_stats(self.clean()))
        )

    # -- forecasting ---------------------------------------------------------
    def hourly(self) -> DataFrame:
        return self.stage("hourly_counts", lambda: profiles.hourly_counts(self.clean(), FORECAST_TOP))

    def as_of(self) -> DataFrame:
        """One row: the latest clean date."""
        return self.clean().agg(F.max("date").alias("as_of"))

    def features(self) -> DataFrame:
        return self.stage("forecast_features", lambda: feat.forecast_features(self.hourly()))

    def split_features(self) -> DataFrame:
        return self.features().withColumn("is_test", feat.holdout_flags(self.features()))

    def model(self) -> fc.Forecaster:
        """The fitted forecaster: loaded if saved for this input, else fitted and saved."""
        if "model" not in self._memo:
            path = self.store.path("forecaster_model")
            if not stages.is_complete(self.spark, path):
                train = self.split_features().filter(~F.col("is_test"))
                fc.fit_forecaster(train).save(self.spark, path)
            self._memo["model"] = fc.Forecaster.load(self.spark, path)
        return self._memo["model"]

    def scored(self) -> DataFrame:
        return self.stage("forecast_scored", lambda: fc.score(self.model(), self.split_features()))

    def grid(self) -> DataFrame:
        return self.stage("forecast_grid", lambda: feat.forecast_grid(self.hourly(), self.as_of()))

    def predictions(self) -> DataFrame:
        """The learned seven-day forecast with all features (predictions_7day)."""
        return self.stage("predictions_7day", lambda: fc.predict_counts(self.model(), self.grid()))

    def stand_in(self) -> DataFrame:
        """The profile forecast: each hour's historical mean count per junction."""
        return self.stage("forecast_profile", lambda: feat.stand_in_forecast(self.hourly(), self.as_of()))

    def schedule_junctions(self) -> DataFrame:
        return profiles.top_keys(self.clean(), "junction_name", SCHEDULE_TOP)

    # -- decisions ------------------------------------------------------------
    def cii(self) -> DataFrame:
        return self.stage("cii_scores", lambda: scoring.congestion_index(self.enriched(), self.clean()))

    def epi(self, forecast: DataFrame | None = None) -> DataFrame:
        f = self.stand_in() if forecast is None else forecast
        return scoring.priority_index(self.cii(), self.enriched(), f)

    def epi_stage(self) -> DataFrame:
        return self.stage("epi_rankings", lambda: self.epi())

    def modes(self) -> DataFrame:
        return self.stage("enforcement_mode", lambda: scoring.enforcement_mode(self.cii(), self.clean()))
