"""The built-in catalog of United States economic indicators."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.raw import get_declared_types

# Fields: source series ID, subject, published table name, value column name, value type.
INDICATORS = (
    ("COMREPUSQ159N", "Commercial real estate prices", "CREPIData", "repi", "FLOAT"),
    ("CPIAUCSL", "Consumer prices, all items", "CPIAllUrbanData", "cpi", "FLOAT"),
    (
        "CUSR0000SAS4",
        "Consumer prices, transportation",
        "CPITransportationData",
        "cpit",
        "FLOAT",
    ),
    ("DGORDER", "Durable goods orders", "DurableGoodsData", "dg", "INT"),
    ("DTRSRX1Q020SBEA", "Personal consumption, travel", "RPCETData", "rpcet", "FLOAT"),
    ("FEDFUNDS", "Federal funds rate", "FederalFundsRateData", "fedfundsrate", "FLOAT"),
    ("GDPC1", "Gross domestic product", "GDPData", "gdp", "FLOAT"),
    ("HOUST", "Housing starts", "HousingstartData", "units", "INT"),
    ("INDPRO", "Industrial production", "IndustrialProductionData", "ip", "FLOAT"),
    (
        "LNS12034560",
        "Agricultural employment",
        "EmploymentAgricultureData",
        "ela",
        "INT",
    ),
    (
        "PCESC96",
        "Personal consumption",
        "PersonalConsumptionExpenditureData",
        "pce",
        "FLOAT",
    ),
    (
        "PCU481112481112",
        "Producer prices, air freight",
        "PPIScheduledAirFlight",
        "ppisfat",
        "FLOAT",
    ),
    (
        "PCUOMFGOMFG",
        "Producer prices, manufacturing",
        "ProducerPriceIndexManufacturingData",
        "ppim",
        "FLOAT",
    ),
    ("TCU", "Capacity utilization", "CapacityUtilizationData", "tcu", "FLOAT"),
    ("TSIFRGHT", "Freight services index", "FreightTransportationData", "fti", "FLOAT"),
    ("TTLCONS", "Construction spending", "TotalConstructionSpendingData", "tcs", "INT"),
    (
        "UNRATE",
        "Unemployment rate",
        "UnemploymentRateData",
        "unemploymentrate",
        "FLOAT",
    ),
    ("USSTHPI", "House prices", "HousingPriceIndexData", "hpi", "FLOAT"),
    (
        "WPU01",
        "Producer prices, farming",
        "ProducerPriceIndexCommodityData",
        "ppif",
        "FLOAT",
    ),
)


def build_indicator_catalog(spark: SparkSession) -> DataFrame:
    """Return the indicators as a DataFrame with the `series_catalog` columns."""
    return spark.createDataFrame(
        pa.table(
            list(zip(*INDICATORS)), names=list(get_declared_types("series_catalog"))
        )
    )
