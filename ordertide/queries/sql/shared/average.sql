-- revenue / order_volume in whole cents, ties away from zero; null unless the volume is positive.
CASE WHEN order_volume > 0 THEN CAST(
    CAST(sign(revenue) * ((CAST(abs(revenue) * 200 AS HUGEINT) + order_volume)
                          // (2 * CAST(order_volume AS HUGEINT))) AS DECIMAL(25, 0)) * 0.01
    AS DECIMAL(25, 2)) END
