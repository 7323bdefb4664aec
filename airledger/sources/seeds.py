"""Seed lookup tables for a new landing zone. After seeding, they are maintained manually there."""

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.session import create_literal_df

# Major US hubs with weather coverage: (IATA code, name, city, state, latitude, longitude).
US_HUBS = (
    ("ATL", "Hartsfield-Jackson Atlanta", "Atlanta", "GA", 33.6407, -84.4277),
    ("ORD", "O'Hare International", "Chicago", "IL", 41.9742, -87.9073),
    ("DFW", "Dallas/Fort Worth International", "Dallas", "TX", 32.8998, -97.0403),
    ("DEN", "Denver International", "Denver", "CO", 39.8561, -104.6737),
    ("LAX", "Los Angeles International", "Los Angeles", "CA", 33.9416, -118.4085),
    ("JFK", "John F. Kennedy International", "New York", "NY", 40.6413, -73.7781),
    ("SFO", "San Francisco International", "San Francisco", "CA", 37.6213, -122.3790),
    ("SEA", "Seattle-Tacoma International", "Seattle", "WA", 47.4502, -122.3088),
    ("LAS", "Harry Reid International", "Las Vegas", "NV", 36.0840, -115.1537),
    ("MCO", "Orlando International", "Orlando", "FL", 28.4312, -81.3081),
    ("CLT", "Charlotte Douglas International", "Charlotte", "NC", 35.2144, -80.9473),
    ("PHX", "Phoenix Sky Harbor", "Phoenix", "AZ", 33.4352, -112.0101),
    ("MIA", "Miami International", "Miami", "FL", 25.7959, -80.2870),
    ("IAH", "George Bush Intercontinental", "Houston", "TX", 29.9902, -95.3368),
    ("EWR", "Newark Liberty International", "Newark", "NJ", 40.6895, -74.1745),
    ("BOS", "Logan International", "Boston", "MA", 42.3656, -71.0096),
    ("MSP", "Minneapolis–Saint Paul", "Minneapolis", "MN", 44.8848, -93.2223),
    ("DTW", "Detroit Metropolitan", "Detroit", "MI", 42.2162, -83.3554),
    ("PHL", "Philadelphia International", "Philadelphia", "PA", 39.8744, -75.2424),
    ("LGA", "LaGuardia", "New York", "NY", 40.7769, -73.8740),
    ("BWI", "Baltimore/Washington International", "Baltimore", "MD", 39.1754, -76.6683),
    ("SLC", "Salt Lake City International", "Salt Lake City", "UT", 40.7899, -111.9791),
    ("SAN", "San Diego International", "San Diego", "CA", 32.7338, -117.1933),
    ("TPA", "Tampa International", "Tampa", "FL", 27.9755, -82.5332),
    ("DCA", "Ronald Reagan Washington National", "Washington", "DC", 38.8512, -77.0402),
    ("MDW", "Chicago Midway", "Chicago", "IL", 41.7868, -87.7522),
    ("HNL", "Daniel K. Inouye International", "Honolulu", "HI", 21.3187, -157.9225),
    ("PDX", "Portland International", "Portland", "OR", 45.5898, -122.5951),
    ("STL", "St. Louis Lambert", "St. Louis", "MO", 38.7499, -90.3748),
    ("AUS", "Austin-Bergstrom", "Austin", "TX", 30.1945, -97.6699),
)

# Reporting US carriers, as a mapping of carrier code to name.
US_CARRIERS = {
    "DL": "Delta Air Lines",
    "AA": "American Airlines",
    "UA": "United Airlines",
    "WN": "Southwest Airlines",
    "B6": "JetBlue Airways",
    "AS": "Alaska Airlines",
    "NK": "Spirit Airlines",
    "F9": "Frontier Airlines",
    "G4": "Allegiant Air",
    "HA": "Hawaiian Airlines",
    "SY": "Sun Country Airlines",
    "OO": "SkyWest Airlines",
    "YX": "Republic Airways",
    "MQ": "Envoy Air",
    "OH": "PSA Airlines",
    "9E": "Endeavor Air",
    "YV": "Mesa Airlines",
    "QX": "Horizon Air",
}


def hub_list(spark: SparkSession) -> DataFrame:
    rows = ((position, *hub) for position, hub in enumerate(US_HUBS, 1))
    return create_literal_df(spark, rows, schemas.HUB_LIST)


def carrier_names(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, US_CARRIERS.items(), schemas.CARRIER_NAMES)
