"""Start-up of a deployment: historical archives first, then the live feed."""

import warnings

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.plans.archive import NO_ARCHIVE, InvalidArchiveError, bootstrap, configured_archives
from tickforge.plans.bars import full_refresh
from tickforge.sources.archive import ArchiveSchemaError
from tickforge.streaming.ingest import LiveIngest, start_ingest

FAILED = "failed"


def load_archives(handler: LiveIngest, archives: DataFrame = None) -> DataFrame:
    """Load archives into empty markets and report each market's status, whatever goes wrong.

    ``archives`` defaults to the files that the markets' settings name.  A load that fails
    as a whole leaves no rows and gives every market with an archive the status ``failed``.
    """
    markets = handler.markets
    try:
        if archives is None:
            archives = configured_archives(handler.spark, markets)
        return bootstrap(handler.ticks, archives, markets)
    except InvalidArchiveError as invalid:
        warnings.warn(str(invalid), stacklevel=2)
        return invalid.report
    except (ArchiveSchemaError, PySparkException) as error:
        warnings.warn(f"archives are not loaded: {error}", stacklevel=2)
        status = F.when(F.col("archive_path").isNull(), NO_ARCHIVE).otherwise(FAILED)
        return markets.select("market_id", status.alias("status"), F.lit(0).cast("long").alias("rows_loaded"))


def start_up(handler: LiveIngest, messages: DataFrame, checkpoint: str, archives: DataFrame = None,
             trigger: dict = None):
    """Load archives, refresh all bars and go live on the handler's stores.

    Returns the running query and the load report.  The feed starts even if no archive loads.
    """
    report = load_archives(handler, archives)
    full_refresh(handler.bars, handler.ticks.read(), handler.markets)
    return start_ingest(messages, handler, checkpoint, trigger), report
