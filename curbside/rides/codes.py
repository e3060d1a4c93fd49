"""Code-to-label mappings and value bands for the operational reports."""

from curbside.functions.labels import Band

# Product lines: premier, business premier, express, business express.
PRODUCT_NAMES = {1: "滴滴专车", 2: "滴滴企业专车", 3: "滴滴快车", 4: "滴滴企业快车"}

# Timeliness: real-time, booked.
TIMELINESS_NAMES = {0: "实时", 1: "预约"}

# Traffic types: ordinary, business hourly hire, business airport pickup and drop-off packages, pooled,
# airport pickup, airport drop-off, intercity pooled. Any other code maps to "unknown".
TRAFFIC_NAMES = {
    0: "普通散客",
    1: "企业时租",
    2: "企业接机套餐",
    3: "企业送机套餐",
    4: "拼车",
    5: "接机",
    6: "送机",
    302: "跨城拼车",
}
UNKNOWN_TRAFFIC = "未知"

# Traffic types in the SQL report. Code 3 has the same label as code 2, and 302 is unmapped.
SQL_TRAFFIC_NAMES = {
    0: "普通散客",
    1: "企业时租",
    2: "企业接机套餐",
    3: "企业接机套餐",
    4: "拼车",
    5: "接机",
    6: "送机",
}

# Monday to Sunday.
WEEKDAY_NAMES = {
    1: "星期一",
    2: "星期二",
    3: "星期三",
    4: "星期四",
    5: "星期五",
    6: "星期六",
    7: "星期日",
}

# Estimated price. The bands have gaps: a fee of 15.5 matches no band.
PRICE_BANDS = (
    Band("0_15", 0, 15),
    Band("16_30", 16, 30),
    Band("31_50", 31, 50),
    Band("51_100", 51, 100),
    Band("100+", 100),
)

# Estimated distance in metres, labelled in kilometres. These also have gaps, and exactly 50001 matches no band.
DISTANCE_BANDS = (
    Band("0_10", 0, 10000),
    Band("10_20", 10001, 20000),
    Band("20_30", 20001, 30000),
    Band("30_50", 30001, 50000),
    Band("50+", 50001),
)
