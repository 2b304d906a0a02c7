"""Defaults of the coordination scheme.

Values that define the scheme's behaviour (nominal frequency, packet size,
window width) are parameters of the operators; these are their defaults.
"""

# Nominal grid frequency in Hz, used when a run does not state its own.
NOMINAL_HZ = 50.0

# Default energy packet: 4000 W for 300 s.
PACKET_POWER_W = 4000.0
PACKET_TIME_S = 300.0

# Default battery capacity in kWh and charge band.
CAPACITY_KWH = 13.5
SOC_LOW = 0.2
SOC_HIGH = 0.8

# Width of the coordinator's summary windows.
SUMMARY_WINDOW = "5 seconds"

# Joules per GW·s and per kWh.
JOULES_PER_GWS = 1e9
JOULES_PER_KWH = 3.6e6

# Request and response enums on the wire.
REQUEST_TYPES = ("CHARGE", "DISCHARGE")
RESPONSE_TYPES = ("GRANTED", "DENIED")

# Topic names used in reports, mapped to the tables that hold their messages.
TOPIC_TABLES = {
    "frequency": "freq_msgs",
    "requests": "request_msgs",
    "responses": "response_msgs",
    "actions": "action_msgs",
}

# Width of the time buckets that split as-of joins and ordered scans into
# independent window partitions (seconds).  A hot key is spread over its
# buckets, so no single task holds a whole run or battery history.
ASOF_BUCKET_SECONDS = 300
