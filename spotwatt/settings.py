"""Domain constants and default parameters.

These values define the tariff and metadata conventions of the Finnish metering
and spot-price data the library works on.
"""

from decimal import Decimal

# Wall-clock zone of meter readings, spot feeds and report calendars.
ZONE = "Europe/Helsinki"

# Finnish VAT on electricity, added to spot feed values (cents/kWh before VAT).
VAT_RATE = Decimal("0.255")

# Retail margin in cents/kWh added on top of the VAT-inclusive spot price.
DEFAULT_MARGIN = Decimal("0.6")

# Fixed-price contract (cents/kWh) that spot costs are compared with.
DEFAULT_FIXED_PRICE = 8.5

# Default look-back of the chart job, in days.
DEFAULT_LOOKBACK_DAYS = 30

# Metering-point metadata values: the point type of a consumption meter, the
# device name of a production meter, and the description sentence that marks a
# consumption point of a household that also produces.
CONSUMPTION_POINT_TYPE = "kulutus"
PRODUCTION_DEVICE_NAME = "Tuotannon virtuaalilaite"
PRODUCTION_SITE_DESCRIPTION = "Liittymällä tuotannon käyttöpaikka."

# Largest row count a lookup side may have to be broadcast to every task.  The
# sides passed in are narrow (an hour and a price, a file name, a header), so
# this keeps a broadcast to a few tens of megabytes.
BROADCAST_MAX_ROWS = 500_000
