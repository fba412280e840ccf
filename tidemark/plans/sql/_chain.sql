WITH
run_clock AS (
    SELECT max(landed_at) AS run_ts FROM landing_files
),
discovered AS (
    SELECT *
    FROM landing_files
    WHERE suffix(file_name, '.csv') AND file_name NOT IN ('dim_seller.csv', 'dim_product.csv')
),
name_parts AS (
    SELECT
        d.*,
        regexp_full_match(file_name, '([0-9]+)_([0-9]{4})_([0-9]{2})_sales.*\.csv') AS name_ok,
        TRY_CAST(regexp_extract(file_name, '^([0-9]+)_([0-9]{4})_([0-9]{2})_sales', 1) AS INTEGER) AS s,
        TRY_CAST(regexp_extract(file_name, '^([0-9]+)_([0-9]{4})_([0-9]{2})_sales', 2) AS INTEGER) AS y,
        TRY_CAST(regexp_extract(file_name, '^([0-9]+)_([0-9]{4})_([0-9]{2})_sales', 3) AS INTEGER) AS m
    FROM discovered d
),
parsed AS (
    SELECT
        file_name, landed_at, byte_size, header,
        CASE WHEN name_ok AND s IS NOT NULL AND m BETWEEN 1 AND 12 THEN s END AS seller_id,
        CASE WHEN name_ok AND s IS NOT NULL AND m BETWEEN 1 AND 12 THEN y END AS ref_year,
        CASE WHEN name_ok AND s IS NOT NULL AND m BETWEEN 1 AND 12 THEN m END AS ref_month
    FROM name_parts
),
classified AS (
    SELECT
        p.*,
        CASE
            WHEN seller_id IS NULL THEN 'invalid_filename_pattern'
            WHEN header IS NULL AND byte_size > 0 THEN 'read_error'
            WHEN header IS NULL
                OR NOT list_has_all(string_split(header, ','),
                                    ['order_id', 'product_id', 'quantity', 'amount', 'status', 'sale_date'])
                THEN 'missing_required_columns'
            ELSE 'valid'
        END AS outcome
    FROM parsed p
),
valid_files AS (
    SELECT * FROM classified WHERE outcome = 'valid'
),
bronze AS (
    SELECT
        r.order_id, r.product_id, r.quantity, r.amount, r.discount, r.status, r.sale_date,
        r.channel, r.coupon_code, r.note,
        v.seller_id AS _seller_id, v.ref_year AS _ref_year, v.ref_month AS _ref_month,
        r.file_name AS _source_file,
        (SELECT run_ts FROM run_clock) AS _bronze_ts
    FROM sale_rows r
    JOIN valid_files v USING (file_name)
),
typed AS (
    SELECT
        order_id,
        CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(trim(product_id, ' ') AS INTEGER) END AS product_id,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(amount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
             THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18, 4)) END AS amount,
        CASE WHEN regexp_full_match(discount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
             THEN TRY_CAST(trim(discount, ' ') AS DECIMAL(18, 4)) END AS discount,
        lower(trim(status, ' ')) AS status,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
        _seller_id AS seller_id,
        _ref_year AS ref_year,
        _ref_month AS ref_month,
        _source_file AS source_file,
        order_id AS raw_order_id, product_id AS raw_product_id, quantity AS raw_quantity,
        amount AS raw_amount, status AS raw_status, sale_date AS raw_sale_date
    FROM bronze
),
flagged AS (
    SELECT
        t.*,
        (order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
         AND sale_date IS NOT NULL AND coalesce(amount > 0, false) AND coalesce(quantity > 0, false)
         AND coalesce(status IN ('completed', 'cancelled', 'pending', 'refunded'), false)) AS is_valid
    FROM typed t
),
valid_rows AS (
    SELECT order_id, product_id, quantity, amount, discount, status, sale_date,
           seller_id, ref_year, ref_month, source_file
    FROM flagged WHERE is_valid
),
deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT v.*, row_number() OVER (
            PARTITION BY order_id, product_id, quantity, amount, status, sale_date, seller_id
            ORDER BY source_file, discount DESC NULLS LAST) AS rn
        FROM valid_rows v
    ) WHERE rn = 1
),
sellers_typed AS (
    SELECT
        CASE WHEN regexp_full_match(seller_id, ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(trim(seller_id, ' ') AS INTEGER) END AS seller_id,
        array_to_string(list_transform(string_split(trim(seller_name, ' '), ' '),
                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS seller_name,
        upper(trim(state, ' ')) AS state,
        created_on
    FROM seller_register
),
sellers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT s.*, row_number() OVER (
            PARTITION BY seller_id
            ORDER BY seller_name NULLS LAST, state NULLS LAST, created_on NULLS LAST) AS rn
        FROM sellers_typed s WHERE seller_id IS NOT NULL
    ) WHERE rn = 1
),
products_typed AS (
    SELECT
        CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(trim(product_id, ' ') AS INTEGER) END AS product_id,
        array_to_string(list_transform(string_split(trim(product_name, ' '), ' '),
                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product_name,
        array_to_string(list_transform(string_split(trim(category, ' '), ' '),
                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
        unit
    FROM product_register
),
products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, row_number() OVER (
            PARTITION BY product_id
            ORDER BY product_name NULLS LAST, category NULLS LAST, unit NULLS LAST) AS rn
        FROM products_typed p WHERE product_id IS NOT NULL
    ) WHERE rn = 1
),
silver_attrs AS (
    SELECT
        d.order_id, d.seller_id, d.product_id, d.sale_date, d.quantity, d.amount, d.discount,
        d.status, d.ref_year, d.ref_month,
        s.seller_id IS NOT NULL AS seller_registered,
        p.product_id IS NOT NULL AS product_registered,
        (year(d.sale_date) <> d.ref_year OR month(d.sale_date) <> d.ref_month) AS late_arriving,
        d.source_file,
        (SELECT run_ts FROM run_clock) AS silver_ts,
        s.state, p.product_name, p.category
    FROM deduped d
    LEFT JOIN sellers s ON d.seller_id = s.seller_id
    LEFT JOIN products p ON d.product_id = p.product_id
),
silver AS (
    SELECT order_id, seller_id, product_id, sale_date, quantity, amount, discount, status,
           ref_year, ref_month, seller_registered, product_registered, late_arriving,
           source_file, silver_ts
    FROM silver_attrs
),
gold AS (
    SELECT
        a.*,
        CAST(amount - coalesce(discount, 0) AS DECIMAL(18, 4)) AS net_amount,
        strftime(sale_date, '%Y-%m') AS year_month,
        silver_ts AS gold_ts
    FROM silver_attrs a
),
completed AS (
    SELECT * FROM gold WHERE status = 'completed'
),
seller_dim AS (
    SELECT seller_id, seller_name, state, created_on, false AS is_unregistered FROM sellers
    UNION ALL
    SELECT DISTINCT seller_id, 'Unknown', NULL, NULL, true FROM silver WHERE NOT seller_registered
),
product_dim AS (
    SELECT product_id, product_name, category, unit, false AS is_unregistered FROM products
    UNION ALL
    SELECT DISTINCT product_id, 'Unknown', 'Unknown', NULL, true FROM silver WHERE NOT product_registered
),
seller_period AS (
    SELECT seller_id, ref_year, ref_month, round(sum(amount), 2) AS revenue,
           ref_year * 12 + ref_month - 1 AS pidx
    FROM completed
    GROUP BY seller_id, ref_year, ref_month
),
lagged AS (
    SELECT
        sp.*,
        lag(revenue, 1) OVER w AS prev1,
        lag(revenue, 2) OVER w AS prev2,
        lag(pidx, 1) OVER w AS pidx1,
        lag(pidx, 2) OVER w AS pidx2
    FROM seller_period sp
    WINDOW w AS (PARTITION BY seller_id ORDER BY ref_year, ref_month)
)
