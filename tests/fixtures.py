"""Small hand-made inputs with the dirt the jobs must handle.

All lines are made up for the tests.
"""

EDGE_LOG = [
    "[INFO] 2026-02-03 07:15:00|User:1|Play:Movie_2|Dur:25",
    "[INFO] 2026-02-03 07:46:00|User:1|Play:Movie_1|Dur:44",
    "[INFO] 2026-02-03 08:30:00|User:1|Play:Movie_4|Dur:50",
    "[INFO] 2026-02-03 09:40:00|User:1|Play:Movie_3|Dur:12",
    "[INFO] 2026-02-03 10:11:30|User:1|Play:Movie_77|Dur:5",
    "[INFO] 2023-06-17 14:20:00|User:41|Play:Movie_3|Dur:55",
    "[INFO] 2023-06-17 14:55:00|User:41|Play:Movie_1|Dur:-5|",
    "[INFO] 2023-06-17 14:57:30|User:41|Play:Movie_2|Dur:15",
    "[INFO] nope|2|Play:Movie_1|7",
    "[INFO] 2025-11-13 18:00:00|User:3|Play:Movie_1|Dur:abc",
    "[INFO] 2025-11-13 18:00:00|User: 3|Play:Movie_1|Dur:5",
    "[INFO] 2025-11-13 18:00:00|User:3|Pause:Movie_1|Dur:5",
    "[INFO] 2025-11-13 18:00:00|User:3|Play:Movie_1|Dur:5|x",
    "[ERROR] 2025-11-13 18:01:00|Code:503|Msg:unavailable",
    "[ERROR] 2025-11-13 18:02:00|Code:500|User:1503",
    "[ERROR] 2025-11-13 18:03:00|Code:502|Code:503",
    "[ERROR] 2025-11-13 18:04:00|Msg:no code",
    "[ERROR]x 2025-11-13 18:05:00|Code:503",
    "[WARN] 2025-11-13 18:06:00|slow",
    "garbage",
    "[INFO]",
]

# More dirt of the kinds real logs show; none of these lines is a valid play.
DIRTY_PLAY_LINES = [
    "[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:12.5",
    "[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:",
    "[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:99999999999999999999",
    "[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:12 ",
    "[INFO] 2026-01-05 10:00:00|User:٥٦|Play:Movie_9|Dur:12",
    "[INFO] 2026-01-05 10:00:00|user:5|Play:Movie_9|Dur:12",
    "[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_1dcd6ab2d|Dur:12",
    "[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:12|Device:tv",
    "[info] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:12",
    " [INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:12",
    "\ufeff[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:12",
]

# Dirty but valid plays: signs, leading zeros, two trailing pipes, odd timestamps.
ODD_VALID_PLAYS = [
    ("[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:+026", (5, 9, 26, "2026-01-05 10:00:00")),
    ("[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:-024", (5, 9, -24, "2026-01-05 10:00:00")),
    ("[INFO] 2026-01-05 10:00:00|User:5|Play:Movie_9|Dur:41||", (5, 9, 41, "2026-01-05 10:00:00")),
    ("[INFO] 2026-01-05|User:5|Play:Movie_9|Dur:76", (5, 9, 76, "2026-01-05")),
    ("[INFO] 2026-01-05T05:05:34|User:5|Play:Movie_9|Dur:62", (5, 9, 62, "2026-01-05T05:05:34")),
    ("[INFO] 2026-02-30 10:00:00|User:5|Play:Movie_9|Dur:3", (5, 9, 3, "2026-02-30 10:00:00")),
    ("[INFO] 2026-01-05 10:00:00|User:User:5|Play:Movie_9|Dur:Dur:8", (5, 9, 8, "2026-01-05 10:00:00")),
]

EDGE_CATALOG = [
    "id,title,genres,subscription_price,release_date,country",
    "1,Alpha,Action|Drama,$14.99,2020-01-01,ES",
    "2,Beta,,$9.99,2021-05-05,US",
    '3,"Gamma, The",Drama,N/A,unknown,',
    "4,Delta,Comedy,$4.99,2019-03-03,MX",
    "4,Delta,Comedy,4.99,2019-03-03,MX",
    "x,BadId,Drama,$1.00,2020-01-01,ES",
    "6,Short,Drama",
    "7,Long,Drama,$1.00,2020-01-01,ES,extra",
    ",NoId,Horror,$2.50,2018-08-08,FR",
]

# Catalog dirt: repeated header, blank line, unmatched quote, fractional id, prices
# that must read as null or as 9.99, genre pieces kept exactly.
DIRTY_CATALOG = [
    "id,title,genres,subscription_price,release_date,country",
    "",
    '11,"Broken,Drama,$7.99,2024-02-10,JP',
    "12.5,Half,Drama,$7.99,2024-02-10,JP",
    "+13,Signed,Drama,$$9.99,2024-02-10,JP",
    "14,Padded, Drama|drama|,  $9.99 ,2024-02-10, es",
    '15,Thousands,Drama,"$1,234.00",2024-02-10,JP',
    '16,Comma,Drama,"9,99",2024-02-10,JP',
    "17,Free,Drama,free,2024-02-10,JP",
    "id,title,genres,subscription_price,release_date,country",
    "99999999999999999999,Huge,Drama,$1.00,2024-02-10,JP",
]
