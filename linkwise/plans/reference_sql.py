"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over views named ``customer_feed``,
``batch_tracker`` and ``phone_plan``.  They are written for clarity, not
scale: pairs are listed explicitly and entities are found by a recursive
reachability closure, a different route from the Spark jobs, so the tests
compare two independent computations.
"""

from __future__ import annotations

# Shared steps: conformed lines, first-landed lines, label order, cleansing.
_BASE_CTES = r"""
conformed AS (
    SELECT
        CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS id,
        CASE WHEN regexp_full_match(trim(Userid), '[+-]?[0-9]+') THEN TRY_CAST(trim(Userid) AS INTEGER) END AS Userid,
        SkinID, username, first_name, last_name, email, gender, ip_address, RegDate, RegIP, LastIP, DOB,
        Postcode, MobilePhone, Landline, Address1, City, County, Country, SelfExcludedUntil, Status,
        batch, source_file, landed_at
    FROM customer_feed
    WHERE regexp_full_match(trim(id), '[+-]?[0-9]+') AND TRY_CAST(trim(id) AS INTEGER) IS NOT NULL
),
arrivals AS (
    SELECT batch, min(landed_at) AS first_landed_at FROM customer_feed GROUP BY batch
),
load_order AS (
    SELECT batch, first_landed_at, row_number() OVER (ORDER BY first_landed_at, batch) AS load_seq FROM arrivals
),
first_lines AS (
    SELECT c.*, o.load_seq
    FROM conformed c JOIN load_order o ON c.batch = o.batch AND c.landed_at = o.first_landed_at
),
code_pat AS (
    SELECT calling_code, '(?:' || string_agg('(?:' || valid_regex || ')', '|') || ')' AS pat
    FROM phone_plan GROUP BY calling_code
),
mob0 AS (
    SELECT DISTINCT MobilePhone, Country FROM customer_feed WHERE MobilePhone IS NOT NULL
),
mob1 AS (
    SELECT m.MobilePhone, m.Country,
           regexp_replace(m.MobilePhone, '[^0-9]', '', 'g') AS digits,
           starts_with(trim(m.MobilePhone), '+') AS plus,
           r.calling_code AS rcc, r.idd_prefix AS ridd, r.trunk_prefix AS rtrunk, cp.pat AS rpat
    FROM mob0 m
    LEFT JOIN phone_plan r ON m.Country = r.region
    LEFT JOIN code_pat cp ON cp.calling_code = r.calling_code
),
mob2 AS (
    SELECT *,
           plus OR coalesce(starts_with(digits, ridd), false) AS intl,
           CASE WHEN plus THEN digits
                WHEN coalesce(starts_with(digits, ridd), false) THEN substr(digits, length(ridd) + 1) END AS idigits
    FROM mob1
),
mob3 AS (
    SELECT m.*,
           coalesce(c3.calling_code, c2.calling_code, c1.calling_code) AS icc,
           coalesce(c3.pat, c2.pat, c1.pat) AS ipat
    FROM mob2 m
    LEFT JOIN code_pat c3 ON c3.calling_code = substr(m.idigits, 1, 3)
    LEFT JOIN code_pat c2 ON c2.calling_code = substr(m.idigits, 1, 2)
    LEFT JOIN code_pat c1 ON c1.calling_code = substr(m.idigits, 1, 1)
),
mob4 AS (
    SELECT *,
           CASE WHEN starts_with(digits, rcc) THEN substr(digits, length(rcc) + 1) END AS less_cc,
           CASE WHEN rtrunk IS NOT NULL AND starts_with(digits, rtrunk) THEN substr(digits, length(rtrunk) + 1) END AS less_trunk
    FROM mob3
),
mob5 AS (
    SELECT MobilePhone, Country,
           CASE WHEN intl THEN icc ELSE rcc END AS cc,
           CASE WHEN intl THEN ipat ELSE rpat END AS pat,
           CASE WHEN intl THEN substr(idigits, length(icc) + 1)
                WHEN rcc IS NULL THEN NULL
                WHEN regexp_full_match(digits, rpat) THEN digits
                WHEN less_cc IS NOT NULL AND regexp_full_match(less_cc, rpat) THEN less_cc
                WHEN less_trunk IS NOT NULL AND regexp_full_match(less_trunk, rpat) THEN less_trunk
                ELSE coalesce(less_trunk, digits) END AS nat
    FROM mob4
),
prefix_len AS (
    SELECT m.MobilePhone, m.Country, max(n.range) AS best
    FROM mob5 m JOIN range(1, 64) n ON n.range < length(m.nat)
    WHERE m.pat IS NOT NULL AND NOT regexp_full_match(m.nat, m.pat) AND regexp_full_match(substr(m.nat, 1, n.range), m.pat)
    GROUP BY ALL
),
mobiles AS (
    SELECT m.MobilePhone, m.Country, m.cc, m.pat, m.nat,
           CASE WHEN m.pat IS NOT NULL AND regexp_full_match(m.nat, m.pat) THEN m.nat
                WHEN p.best IS NOT NULL THEN substr(m.nat, 1, p.best)
                ELSE m.nat END AS repaired
    FROM mob5 m LEFT JOIN prefix_len p ON p.MobilePhone = m.MobilePhone AND p.Country IS NOT DISTINCT FROM m.Country
),
mobile_clean AS (
    SELECT MobilePhone, Country, nat, repaired, cc,
           CASE WHEN cc IS NOT NULL AND nat IS NOT NULL AND length(repaired) BETWEEN 2 AND 17
                THEN cc || regexp_replace(repaired, '^0+', '') END AS mobile_clean,
           coalesce(cc IS NOT NULL AND nat IS NOT NULL AND length(repaired) BETWEEN 2 AND 17
                    AND regexp_full_match(repaired, pat), false) AS mobile_valid
    FROM mobiles
),
cleansed AS (
    SELECT c.id, c.Userid, c.SkinID, c.username, c.first_name, c.last_name,
           CASE WHEN regexp_full_match(c.email, '[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+[.][a-zA-Z]*') THEN c.email END AS email,
           c.gender, c.ip_address, c.RegDate, c.RegIP, c.LastIP, c.DOB, c.Postcode,
           m.mobile_clean AS MobilePhone,
           CASE WHEN length(replace(c.Landline, '-', '')) = 10 THEN replace(c.Landline, '-', '') END AS Landline,
           c.Address1, c.City, c.County, c.Country, c.SelfExcludedUntil, c.Status, c.batch, c.load_seq
    FROM first_lines c
    LEFT JOIN mobile_clean m ON m.MobilePhone = c.MobilePhone AND m.Country IS NOT DISTINCT FROM c.Country
),
records AS (
    SELECT *, row_number() OVER (ORDER BY load_seq,
        id ASC NULLS FIRST, Userid ASC NULLS FIRST, SkinID ASC NULLS FIRST, username ASC NULLS FIRST,
        first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, gender ASC NULLS FIRST,
        ip_address ASC NULLS FIRST, RegDate ASC NULLS FIRST, RegIP ASC NULLS FIRST, LastIP ASC NULLS FIRST,
        DOB ASC NULLS FIRST, Postcode ASC NULLS FIRST, MobilePhone ASC NULLS FIRST, Landline ASC NULLS FIRST,
        Address1 ASC NULLS FIRST, City ASC NULLS FIRST, County ASC NULLS FIRST, Country ASC NULLS FIRST,
        SelfExcludedUntil ASC NULLS FIRST, Status ASC NULLS FIRST) - 1 AS rid
    FROM cleansed
)"""

# Pairs of a record with an earlier-load record under each exact rule.
_PAIR_CTES = r"""
pairs AS (
    SELECT r.rid, s.rid AS sid, 1 AS rule_no FROM records r JOIN records s
      ON s.load_seq < r.load_seq AND r.first_name = s.first_name AND r.ip_address = s.ip_address
    UNION ALL SELECT r.rid, s.rid, 2 FROM records r JOIN records s
      ON s.load_seq < r.load_seq AND r.first_name = s.first_name AND r.username = s.username
    UNION ALL SELECT r.rid, s.rid, 3 FROM records r JOIN records s
      ON s.load_seq < r.load_seq AND r.first_name = s.first_name AND r.DOB = s.DOB AND r.City = s.City
    UNION ALL SELECT r.rid, s.rid, 4 FROM records r JOIN records s
      ON s.load_seq < r.load_seq AND r.first_name = s.first_name AND r.Postcode = s.Postcode
    UNION ALL SELECT r.rid, s.rid, 5 FROM records r JOIN records s
      ON s.load_seq < r.load_seq AND r.DOB = s.DOB AND r.Postcode = s.Postcode
    UNION ALL SELECT r.rid, s.rid, 6 FROM records r JOIN records s
      ON s.load_seq < r.load_seq AND r.Address1 = s.Address1 AND r.Postcode = s.Postcode
    UNION ALL SELECT r.rid, s.rid, 7 FROM records r JOIN records s
      ON s.load_seq < r.load_seq AND r.first_name = s.first_name AND r.last_name = s.last_name
         AND r.Address1 = s.Address1 AND r.City = s.City
    UNION ALL SELECT r.rid, s.rid, 8 FROM records r JOIN records s
      ON s.load_seq < r.load_seq AND r.first_name = s.first_name AND r.MobilePhone = s.MobilePhone
),
best_rule AS (SELECT rid, min(rule_no) AS rule_no FROM pairs GROUP BY rid),
edges AS (SELECT p.rid, p.sid FROM pairs p JOIN best_rule b ON p.rid = b.rid AND p.rule_no = b.rule_no),
reach(rid, sid) AS (
    SELECT rid, sid FROM edges
    UNION
    SELECT r.rid, e.sid FROM reach r JOIN edges e ON r.sid = e.rid
),
entity AS (
    SELECT r.rid, coalesce(
        (SELECT min(x.sid) FROM reach x WHERE x.rid = r.rid AND x.sid NOT IN (SELECT rid FROM best_rule)),
        r.rid) AS eid
    FROM records r
),
links AS (
    SELECT e.rid, b.rule_no, min(p.sid) AS matched_id, e.eid
    FROM entity e JOIN best_rule b ON b.rid = e.rid
    JOIN edges p ON p.rid = e.rid
    JOIN entity se ON se.rid = p.sid AND se.eid = e.eid
    GROUP BY e.rid, b.rule_no, e.eid
)"""

_MASTER_SELECT = r"""
SELECT r.rid AS ID, r.Userid, r.SkinID, r.username, r.first_name, r.last_name, r.email, r.gender,
       r.ip_address, r.RegDate, r.RegIP, r.LastIP, r.DOB, r.Postcode, r.MobilePhone, r.Landline,
       r.Address1, r.City, r.County, r.Country, r.SelfExcludedUntil, r.Status,
       CASE WHEN l.rid IS NULL THEN -1 ELSE e.eid END AS RelatedID,
       e.eid AS EntityId,
       o.email AS OriginalEmail, o.first_name AS OriginalFirstname, o.last_name AS OriginalLastname,
       o.RegDate AS OriginalRegDate, o.DOB AS OriginalDOB, o.Postcode AS OriginalPostcode,
       o.MobilePhone AS OriginalMobilePhone, o.Address1 AS OriginalAddress1, o.City AS OriginalCity,
       r.first_name || '_' || r.last_name || '_' || r.RegIP AS Firstname_Lastname_RegIP,
       r.first_name || '_' || r.last_name || '_' || r.LastIP AS Firstname_Lastname_LastIP,
       r.first_name || '_' || r.last_name || '_' || r.username AS Firstname_Lastname_Username,
       r.first_name || '_' || r.DOB || '_' || r.City AS Firstname_DOB_City,
       r.first_name || '_' || r.Postcode AS Firstname_Postcode,
       r.first_name || '_' || r.MobilePhone AS Firstname_Mobilephone,
       r.DOB || '_' || r.Postcode AS DOB_Postcode,
       r.Address1 || '_' || r.Postcode AS Address1_Postcode,
       r.first_name || '_' || r.last_name || '_' || r.Address1 || '_' || r.City AS Firstname_Lastname_Address1_City,
       strftime(strptime(r.batch, '%Y_%m_%d_%H_%M_%S'), '%m-%d-%Y %H:%M:%S') AS Load_date,
       strftime(strptime(r.batch, '%Y_%m_%d_%H_%M_%S'), '%m-%d-%Y %H:%M:%S') AS LastModifiedDate,
       CASE WHEN l.rid IS NULL THEN NULL ELSE '0' END AS CompareStatus,
       r.load_seq
FROM records r
JOIN entity e ON e.rid = r.rid
LEFT JOIN links l ON l.rid = r.rid
JOIN records o ON o.rid = e.eid"""

# The master after resolving every label from an empty master (default options).
RESOLVED_MASTER_SQL = "WITH RECURSIVE" + _BASE_CTES + "," + _PAIR_CTES + _MASTER_SELECT

# The cleansed records of every line of the feed (all files), as cleanse_records returns them.
CLEANSED_FEED_SQL = "WITH" + _BASE_CTES.replace(
    "FROM first_lines c", "FROM (SELECT *, 0 AS load_seq FROM conformed) c"
) + r"""
SELECT id, Userid, SkinID, username, first_name, last_name, email, gender, ip_address, RegDate, RegIP,
       LastIP, DOB, Postcode, MobilePhone, Landline, Address1, City, County, Country, SelfExcludedUntil,
       Status, batch
FROM cleansed"""

# Each distinct (mobile, country) with its normalised form.
MOBILE_CLEAN_SQL = "WITH" + _BASE_CTES + r"""
SELECT MobilePhone, Country, mobile_clean FROM mobile_clean"""

# Each distinct (mobile, country) with its validity flag.
MOBILE_VALID_SQL = "WITH" + _BASE_CTES + r"""
SELECT MobilePhone, Country, mobile_valid FROM mobile_clean"""

# Over-long mobiles repaired to their longest valid prefix.
MOBILE_TRUNCATED_SQL = "WITH" + _BASE_CTES + r"""
SELECT MobilePhone, Country, nat AS national_before, repaired AS national_after,
       CAST(length(nat) - length(repaired) AS INTEGER) AS dropped
FROM mobile_clean WHERE repaired <> nat"""

# Per label in processing order: accepted first-landed records and running total.
ARRIVAL_COUNTS_SQL = "WITH" + _BASE_CTES + r"""
SELECT o.batch, o.load_seq, coalesce(n.records, 0) AS records,
       sum(coalesce(n.records, 0)) OVER (ORDER BY o.load_seq) AS cumulative
FROM load_order o LEFT JOIN (SELECT batch, count(*) AS records FROM first_lines GROUP BY batch) n ON n.batch = o.batch"""

# Base-master pairs under any exact rule (base = first label, incoming = all later labels).
BASE_RULE_PAIRS_SQL = "WITH" + _BASE_CTES + r""",
base AS (SELECT * FROM records WHERE load_seq = 1),
incoming AS (SELECT * FROM records WHERE load_seq > 1)
SELECT i.batch, i.id, b.rid AS matched_id, b.rid AS entity_id, r.rule_no
FROM incoming i JOIN base b ON true
JOIN (SELECT unnest(range(1, 9)) AS rule_no) r ON true
WHERE CASE r.rule_no
    WHEN 1 THEN i.first_name = b.first_name AND i.ip_address = b.ip_address
    WHEN 2 THEN i.first_name = b.first_name AND i.username = b.username
    WHEN 3 THEN i.first_name = b.first_name AND i.DOB = b.DOB AND i.City = b.City
    WHEN 4 THEN i.first_name = b.first_name AND i.Postcode = b.Postcode
    WHEN 5 THEN i.DOB = b.DOB AND i.Postcode = b.Postcode
    WHEN 6 THEN i.Address1 = b.Address1 AND i.Postcode = b.Postcode
    WHEN 7 THEN i.first_name = b.first_name AND i.last_name = b.last_name AND i.Address1 = b.Address1 AND i.City = b.City
    WHEN 8 THEN i.first_name = b.first_name AND i.MobilePhone = b.MobilePhone
END"""

# Base-master pairs agreeing on at least four of the five fields, by brute force over all pairs.
FOUR_OF_FIVE_PAIRS_SQL = "WITH" + _BASE_CTES + r""",
base AS (SELECT * FROM records WHERE load_seq = 1),
incoming AS (SELECT * FROM records WHERE load_seq > 1),
scored AS (
    SELECT i.batch, i.id, b.rid AS matched_id, b.rid AS entity_id,
           CAST(coalesce(i.first_name = b.first_name, false) AS INTEGER)
         + CAST(coalesce(i.last_name = b.last_name, false) AS INTEGER)
         + CAST(coalesce(i.DOB = b.DOB, false) AS INTEGER)
         + CAST(coalesce(i.email = b.email, false) AS INTEGER)
         + CAST(coalesce(i.Postcode = b.Postcode, false) AS INTEGER) AS agree
    FROM incoming i JOIN base b ON i.first_name = b.first_name OR i.email = b.email
)
SELECT batch, id, matched_id, entity_id, CAST(agree AS INTEGER) AS agree FROM scored WHERE agree >= 4"""

# Lines rejected for a bad id, with the reason.
REJECTED_LINES_SQL = r"""
SELECT source_file, batch, id AS raw_id,
       CASE WHEN id IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(trim(id), '[+-]?[0-9]+') THEN 'malformed'
            ELSE 'out_of_range' END AS reason
FROM customer_feed
WHERE id IS NULL OR NOT regexp_full_match(trim(id), '[+-]?[0-9]+') OR TRY_CAST(trim(id) AS INTEGER) IS NULL"""

# Each distinct landed email with its accepted value.
EMAIL_CLEAN_SQL = r"""
SELECT email, CASE WHEN regexp_full_match(email, '[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+[.][a-zA-Z]*') THEN email END AS email_clean
FROM (SELECT DISTINCT email FROM customer_feed WHERE email IS NOT NULL)"""

# Each distinct landed landline with its cleansed value.
LANDLINE_CLEAN_SQL = r"""
SELECT Landline, CASE WHEN length(replace(Landline, '-', '')) = 10 THEN replace(Landline, '-', '') END AS landline_clean
FROM (SELECT DISTINCT Landline FROM customer_feed WHERE Landline IS NOT NULL)"""

# Per label: lines, files, first arrival and lines of the first-landed files.
LABEL_INVENTORY_SQL = r"""
WITH a AS (SELECT batch, count(*) AS lines, count(DISTINCT source_file) AS files, min(landed_at) AS first_landed_at
           FROM customer_feed GROUP BY batch)
SELECT a.batch, a.lines, a.files, a.first_landed_at,
       (SELECT count(*) FROM customer_feed f WHERE f.batch = a.batch AND f.landed_at = a.first_landed_at) AS first_lines
FROM a"""

# Labels not yet in the ledger, with size and first arrival.
PENDING_LABELS_SQL = r"""
SELECT batch, count(*) AS lines, count(DISTINCT source_file) AS files, min(landed_at) AS first_landed_at
FROM customer_feed WHERE batch NOT IN (SELECT batch FROM batch_tracker)
GROUP BY batch"""

# Landed lines whose label is not in the ledger.
NEW_LABEL_LINES_SQL = r"""
SELECT * FROM customer_feed WHERE batch NOT IN (SELECT batch FROM batch_tracker)"""

# Labels both landed and in the ledger.
SEEN_LABELS_SQL = r"""
SELECT DISTINCT batch FROM customer_feed WHERE batch IN (SELECT batch FROM batch_tracker)"""

# Line contents repeated in the same file.
REPEATED_LINES_SQL = r"""
SELECT *, count(*) AS copies FROM customer_feed GROUP BY ALL HAVING count(*) > 1"""

# The resolved master as a named step, for reports over it.
_MASTER_CTES = "WITH RECURSIVE" + _BASE_CTES + "," + _PAIR_CTES + ",\nmaster AS (" + _MASTER_SELECT + "\n)"

# Master rows of the first label only (the base master).
BASE_MASTER_SQL = _MASTER_CTES + "\nSELECT * FROM master WHERE load_seq = 1"

# New master rows of the second label, resolved against the base master.
SECOND_LOAD_SQL = _MASTER_CTES + "\nSELECT * FROM master WHERE load_seq = 2"

# Root rows of the second label.
SECOND_LOAD_ROOTS_SQL = _MASTER_CTES + "\nSELECT * FROM master WHERE load_seq = 2 AND RelatedID = -1"

# Version rows of the second label.
SECOND_LOAD_VERSIONS_SQL = _MASTER_CTES + "\nSELECT * FROM master WHERE load_seq = 2 AND RelatedID <> -1"

# Highest master ID and row count.
MASTER_HIGH_WATER_SQL = _MASTER_CTES + "\nSELECT coalesce(max(ID), -1) AS max_id, count(*) AS rows FROM master"

# The ledger after resolving every label.
LEDGER_SQL = "WITH" + _BASE_CTES + "\nSELECT batch, load_seq, first_landed_at FROM load_order"

# The staging table after resolving every label.
STAGING_SQL = "WITH" + _BASE_CTES + r"""
SELECT id, Userid, SkinID, username, first_name, last_name, email, gender, ip_address, RegDate, RegIP,
       LastIP, DOB, Postcode, MobilePhone, Landline, Address1, City, County, Country, SelfExcludedUntil,
       Status, batch, load_seq
FROM cleansed"""

# Entities by number of master rows.
ENTITY_SIZES_SQL = _MASTER_CTES + r"""
SELECT rows_per_entity, count(*) AS entities
FROM (SELECT EntityId, count(*) AS rows_per_entity FROM master GROUP BY EntityId) GROUP BY rows_per_entity"""

# Per label: rows written, versions, roots, share of versions.
MATCH_RATE_SQL = _MASTER_CTES + r"""
SELECT o.batch, o.load_seq, count(m.ID) AS records,
       count(m.ID) FILTER (WHERE m.RelatedID <> -1) AS versions,
       count(m.ID) FILTER (WHERE m.RelatedID = -1) AS roots,
       CASE WHEN count(m.ID) = 0 THEN 0.0
            ELSE (count(m.ID) FILTER (WHERE m.RelatedID <> -1))::DOUBLE / count(m.ID) END AS match_rate
FROM load_order o LEFT JOIN master m ON m.load_seq = o.load_seq
GROUP BY o.batch, o.load_seq"""

# Per label and rule: versions linked through that rule.
RULE_HITS_SQL = _MASTER_CTES + r"""
SELECT r.batch, l.rule_no, count(*) AS records
FROM links l JOIN records r ON r.rid = l.rid GROUP BY r.batch, l.rule_no"""

# Row number within entity and predecessor.
VERSION_HISTORY_SQL = _MASTER_CTES + r"""
SELECT ID, EntityId, row_number() OVER (PARTITION BY EntityId ORDER BY ID) AS version_no,
       lag(ID) OVER (PARTITION BY EntityId ORDER BY ID) AS previous_id, load_seq
FROM master"""

# Golden record per entity.
GOLDEN_VIEW_SQL = _MASTER_CTES + r""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY EntityId ORDER BY ID DESC) AS rn,
                  count(*) OVER (PARTITION BY EntityId) AS n,
                  min(load_seq) OVER (PARTITION BY EntityId) AS fl, max(load_seq) OVER (PARTITION BY EntityId) AS ll
           FROM master),
accts AS (SELECT EntityId, count(DISTINCT Userid) AS accounts FROM master GROUP BY EntityId)
SELECT r.EntityId, r.ID AS latest_id, r.Userid, r.SkinID, r.username, r.first_name, r.last_name, r.email, r.DOB,
       r.Postcode, r.MobilePhone, r.Landline, r.Address1, r.City, r.Country, r.SelfExcludedUntil, r.Status,
       r.n AS rows, r.fl AS first_load_seq, r.ll AS last_load_seq, a.accounts
FROM ranked r JOIN accts a ON a.EntityId = r.EntityId WHERE r.rn = 1"""

# Entities linking two or more accounts.
MULTI_ACCOUNT_SQL = _MASTER_CTES + r"""
SELECT EntityId, count(DISTINCT Userid) AS accounts, count(DISTINCT SkinID) AS sites, count(*) AS rows
FROM master GROUP BY EntityId HAVING count(DISTINCT Userid) >= 2"""

# Cleansed mobiles on rows of two or more entities.
SHARED_MOBILE_SQL = _MASTER_CTES + r"""
SELECT MobilePhone, count(DISTINCT EntityId) AS entities, count(*) AS rows, count(DISTINCT Userid) AS accounts
FROM master WHERE MobilePhone IS NOT NULL GROUP BY MobilePhone HAVING count(DISTINCT EntityId) >= 2"""

# IP addresses used by ten or more entities.
SHARED_IP_SQL = _MASTER_CTES + r"""
SELECT ip_address, count(DISTINCT EntityId) AS entities, count(*) AS rows, count(DISTINCT first_name) AS first_names
FROM master WHERE ip_address IS NOT NULL GROUP BY ip_address HAVING count(DISTINCT EntityId) >= 10"""

# Version rows beside the rows they were linked to.
REVIEW_EXPORT_SQL = _MASTER_CTES + r"""
SELECT v.ID AS version_id, l.matched_id, v.EntityId, l.rule_no,
       v.first_name, v.last_name, v.username, v.ip_address, v.DOB, v.City, v.Postcode, v.MobilePhone, v.Address1,
       m.first_name AS first_name_matched, m.last_name AS last_name_matched, m.username AS username_matched,
       m.ip_address AS ip_address_matched, m.DOB AS DOB_matched, m.City AS City_matched,
       m.Postcode AS Postcode_matched, m.MobilePhone AS MobilePhone_matched, m.Address1 AS Address1_matched
FROM links l JOIN master v ON v.ID = l.rid JOIN master m ON m.ID = l.matched_id"""

# Master rows of loads that first landed by 2024-02-01 00:00:00.
MASTER_AS_OF_SQL = _MASTER_CTES + r"""
SELECT m.* FROM master m JOIN load_order o ON o.load_seq = m.load_seq
WHERE o.first_landed_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'"""

# Per (label, rule): unordered agreeing pairs within the label.
WITHIN_LABEL_PAIRS_SQL = "WITH" + _BASE_CTES + r""",
wp AS (
    SELECT r.batch, 1 AS rule_no FROM records r JOIN records s ON r.batch = s.batch AND r.rid < s.rid AND r.first_name = s.first_name AND r.ip_address = s.ip_address
    UNION ALL SELECT r.batch, 2 FROM records r JOIN records s ON r.batch = s.batch AND r.rid < s.rid AND r.first_name = s.first_name AND r.username = s.username
    UNION ALL SELECT r.batch, 3 FROM records r JOIN records s ON r.batch = s.batch AND r.rid < s.rid AND r.first_name = s.first_name AND r.DOB = s.DOB AND r.City = s.City
    UNION ALL SELECT r.batch, 4 FROM records r JOIN records s ON r.batch = s.batch AND r.rid < s.rid AND r.first_name = s.first_name AND r.Postcode = s.Postcode
    UNION ALL SELECT r.batch, 5 FROM records r JOIN records s ON r.batch = s.batch AND r.rid < s.rid AND r.DOB = s.DOB AND r.Postcode = s.Postcode
    UNION ALL SELECT r.batch, 6 FROM records r JOIN records s ON r.batch = s.batch AND r.rid < s.rid AND r.Address1 = s.Address1 AND r.Postcode = s.Postcode
    UNION ALL SELECT r.batch, 7 FROM records r JOIN records s ON r.batch = s.batch AND r.rid < s.rid AND r.first_name = s.first_name AND r.last_name = s.last_name AND r.Address1 = s.Address1 AND r.City = s.City
    UNION ALL SELECT r.batch, 8 FROM records r JOIN records s ON r.batch = s.batch AND r.rid < s.rid AND r.first_name = s.first_name AND r.MobilePhone = s.MobilePhone
)
SELECT batch, rule_no, count(*) AS pairs FROM wp GROUP BY batch, rule_no"""

# Rule 9 pairs by a blocking different from the Spark job's: any pair agreeing on four of
# the five fields agrees on first name or on last name.
_RULE9_PAIRS = r"""
    UNION ALL SELECT rid, sid, 9 FROM (
        SELECT r.rid, s.rid AS sid,
               CAST(coalesce(r.first_name = s.first_name, false) AS INTEGER)
             + CAST(coalesce(r.last_name = s.last_name, false) AS INTEGER)
             + CAST(coalesce(r.DOB = s.DOB, false) AS INTEGER)
             + CAST(coalesce(r.email = s.email, false) AS INTEGER)
             + CAST(coalesce(r.Postcode = s.Postcode, false) AS INTEGER) AS agree
        FROM records r JOIN records s
          ON s.load_seq < r.load_seq AND (r.first_name = s.first_name OR r.last_name = s.last_name)
    ) WHERE agree >= 4
),"""

# The master after resolving every label with the four-of-five rule as rule 9.
RESOLVED_MASTER_FOUR_OF_FIVE_SQL = RESOLVED_MASTER_SQL.replace(
    "r.first_name = s.first_name AND r.MobilePhone = s.MobilePhone\n),",
    "r.first_name = s.first_name AND r.MobilePhone = s.MobilePhone" + _RULE9_PAIRS,
    1,
)

# Records whose earlier agreeing rows span two or more entities.
AMBIGUOUS_RECORDS_SQL = _MASTER_CTES + r"""
SELECT r.batch, r.id, count(DISTINCT m.EntityId) AS entities, me.EntityId AS chosen_entity
FROM pairs p JOIN records r ON r.rid = p.rid JOIN master m ON m.ID = p.sid JOIN master me ON me.ID = p.rid
GROUP BY p.rid, r.batch, r.id, me.EntityId HAVING count(DISTINCT m.EntityId) >= 2"""

# Rows of different entities agreeing under a rule, all pairs of master rows (both directions of time).
_ROW_AGREEMENT = r""",
agree AS (
    SELECT a.EntityId AS ea, b.EntityId AS eb, 1 AS rule_no FROM master a JOIN master b ON a.first_name = b.first_name AND a.ip_address = b.ip_address
    UNION ALL SELECT a.EntityId, b.EntityId, 2 FROM master a JOIN master b ON a.first_name = b.first_name AND a.username = b.username
    UNION ALL SELECT a.EntityId, b.EntityId, 3 FROM master a JOIN master b ON a.first_name = b.first_name AND a.DOB = b.DOB AND a.City = b.City
    UNION ALL SELECT a.EntityId, b.EntityId, 4 FROM master a JOIN master b ON a.first_name = b.first_name AND a.Postcode = b.Postcode
    UNION ALL SELECT a.EntityId, b.EntityId, 5 FROM master a JOIN master b ON a.DOB = b.DOB AND a.Postcode = b.Postcode
    UNION ALL SELECT a.EntityId, b.EntityId, 6 FROM master a JOIN master b ON a.Address1 = b.Address1 AND a.Postcode = b.Postcode
    UNION ALL SELECT a.EntityId, b.EntityId, 7 FROM master a JOIN master b ON a.first_name = b.first_name AND a.last_name = b.last_name AND a.Address1 = b.Address1 AND a.City = b.City
    UNION ALL SELECT a.EntityId, b.EntityId, 8 FROM master a JOIN master b ON a.first_name = b.first_name AND a.MobilePhone = b.MobilePhone
)"""

# Pairs of distinct entities with agreeing rows, lowest rule.
MERGE_CANDIDATES_SQL = _MASTER_CTES + _ROW_AGREEMENT + r"""
SELECT ea AS entity_a, eb AS entity_b, min(rule_no) AS rule_no FROM agree WHERE ea < eb GROUP BY ea, eb"""

# Connected components of the entity agreement graph.
ENTITY_CLUSTERS_SQL = _MASTER_CTES + _ROW_AGREEMENT + r""",
edge AS (SELECT DISTINCT ea, eb FROM agree WHERE ea <> eb),
reachable(e, o) AS (
    SELECT DISTINCT EntityId, EntityId FROM master
    UNION
    SELECT r.e, g.eb FROM reachable r JOIN edge g ON g.ea = r.o
),
cluster AS (SELECT e AS EntityId, min(o) AS cluster_id FROM reachable GROUP BY e)
SELECT EntityId, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cluster"""

# Violations of each structural law of the master.
INTEGRITY_SQL = _MASTER_CTES + r""",
roots AS (SELECT ID FROM master WHERE RelatedID = -1)
SELECT 'duplicate_id' AS check_name, coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM master GROUP BY ID HAVING count(*) > 1)), 0) AS violations
UNION ALL SELECT 'root_shape', count(*) FROM master WHERE RelatedID = -1 AND (EntityId <> ID OR CompareStatus IS NOT NULL)
UNION ALL SELECT 'version_shape', count(*) FROM master WHERE RelatedID <> -1 AND (RelatedID <> EntityId OR CompareStatus IS DISTINCT FROM '0')
UNION ALL SELECT 'orphan_version', count(*) FROM master WHERE EntityId NOT IN (SELECT ID FROM roots)
UNION ALL SELECT 'version_before_root', count(*) FROM master m WHERE RelatedID <> -1 AND ID < EntityId AND EntityId IN (SELECT ID FROM roots)
UNION ALL SELECT 'null_id', count(*) FROM master WHERE ID IS NULL"""

# Version rows and the tracked attributes differing from first-seen values.
ATTRIBUTE_CHANGES_SQL = _MASTER_CTES + r""",
v AS (SELECT ID, EntityId, list_filter([
        CASE WHEN email IS DISTINCT FROM OriginalEmail THEN 'email' END,
        CASE WHEN first_name IS DISTINCT FROM OriginalFirstname THEN 'first_name' END,
        CASE WHEN last_name IS DISTINCT FROM OriginalLastname THEN 'last_name' END,
        CASE WHEN RegDate IS DISTINCT FROM OriginalRegDate THEN 'RegDate' END,
        CASE WHEN DOB IS DISTINCT FROM OriginalDOB THEN 'DOB' END,
        CASE WHEN Postcode IS DISTINCT FROM OriginalPostcode THEN 'Postcode' END,
        CASE WHEN MobilePhone IS DISTINCT FROM OriginalMobilePhone THEN 'MobilePhone' END,
        CASE WHEN Address1 IS DISTINCT FROM OriginalAddress1 THEN 'Address1' END,
        CASE WHEN City IS DISTINCT FROM OriginalCity THEN 'City' END], lambda x: x IS NOT NULL) AS changed
      FROM master WHERE RelatedID <> -1)
SELECT ID, EntityId, changed, CAST(len(changed) AS INTEGER) AS n_changed FROM v"""

# Entities with a self-exclusion in force on 2024-04-30.
SELF_EXCLUDED_SQL = _MASTER_CTES + r""",
x AS (SELECT *, CASE WHEN regexp_full_match(SelfExcludedUntil, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(SelfExcludedUntil AS DATE) END AS until FROM master)
SELECT EntityId, max(until) FILTER (WHERE until >= DATE '2024-04-30') AS excluded_until,
       count(*) FILTER (WHERE until >= DATE '2024-04-30') AS excluded_rows, count(*) AS rows,
       count(DISTINCT Userid) AS accounts
FROM x GROUP BY EntityId HAVING count(*) FILTER (WHERE until >= DATE '2024-04-30') > 0"""

# Best link per incoming record against the base master, with candidate entities.
BEST_LINK_SQL = "WITH" + _BASE_CTES + r""",
base AS (SELECT * FROM records WHERE load_seq = 1),
incoming AS (SELECT * FROM records WHERE load_seq > 1),
p AS (
    SELECT i.rid, i.batch, i.id, b.rid AS matched_id, r.rule_no
    FROM incoming i JOIN base b ON true JOIN (SELECT unnest(range(1, 9)) AS rule_no) r ON true
    WHERE CASE r.rule_no
        WHEN 1 THEN i.first_name = b.first_name AND i.ip_address = b.ip_address
        WHEN 2 THEN i.first_name = b.first_name AND i.username = b.username
        WHEN 3 THEN i.first_name = b.first_name AND i.DOB = b.DOB AND i.City = b.City
        WHEN 4 THEN i.first_name = b.first_name AND i.Postcode = b.Postcode
        WHEN 5 THEN i.DOB = b.DOB AND i.Postcode = b.Postcode
        WHEN 6 THEN i.Address1 = b.Address1 AND i.Postcode = b.Postcode
        WHEN 7 THEN i.first_name = b.first_name AND i.last_name = b.last_name AND i.Address1 = b.Address1 AND i.City = b.City
        WHEN 8 THEN i.first_name = b.first_name AND i.MobilePhone = b.MobilePhone END
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY rule_no, matched_id) AS rn,
                  count(DISTINCT matched_id) OVER (PARTITION BY rid) AS candidates FROM p)
SELECT batch, id, matched_id, matched_id AS entity_id, rule_no, candidates FROM ranked WHERE rn = 1"""

# Accepted lines with typed ids.
CONFORMED_LINES_SQL = "WITH" + _BASE_CTES + "\nSELECT * FROM conformed"

# The master after a stop (ledger labels first, in arrival order) and a resume (the other labels, in arrival order).
RESUMED_MASTER_SQL = RESOLVED_MASTER_SQL.replace(
    "row_number() OVER (ORDER BY first_landed_at, batch) AS load_seq FROM arrivals",
    "row_number() OVER (ORDER BY batch NOT IN (SELECT batch FROM batch_tracker), first_landed_at, batch) AS load_seq FROM arrivals",
    1,
)

# Labels first landing over an hour after their own time, and labels that overtook them.
LATE_LABELS_SQL = r"""
WITH a AS (SELECT batch, try_strptime(batch, '%Y_%m_%d_%H_%M_%S') AS label_time, min(landed_at) AS first_landed_at
           FROM customer_feed GROUP BY batch),
b AS (SELECT * FROM a WHERE label_time IS NOT NULL)
SELECT x.batch, x.label_time, x.first_landed_at,
       CAST(epoch(x.first_landed_at) - epoch(x.label_time) AS BIGINT) AS delay_seconds,
       (SELECT count(*) FROM b y WHERE y.label_time > x.label_time AND y.first_landed_at < x.first_landed_at) AS overtaken
FROM b x WHERE epoch(x.first_landed_at) - epoch(x.label_time) > 3600"""

# Base-master pairs of one exact rule.
def single_rule_pairs_sql(rule_no: int) -> str:
    return f"SELECT batch, id, matched_id, entity_id FROM ({BASE_RULE_PAIRS_SQL}) WHERE rule_no = {int(rule_no)}"


NAME_IP_PAIRS_SQL = single_rule_pairs_sql(1)
NAME_USERNAME_PAIRS_SQL = single_rule_pairs_sql(2)
NAME_DOB_CITY_PAIRS_SQL = single_rule_pairs_sql(3)
NAME_POSTCODE_PAIRS_SQL = single_rule_pairs_sql(4)
DOB_POSTCODE_PAIRS_SQL = single_rule_pairs_sql(5)
ADDRESS_POSTCODE_PAIRS_SQL = single_rule_pairs_sql(6)
FULLNAME_ADDRESS_PAIRS_SQL = single_rule_pairs_sql(7)
NAME_MOBILE_PAIRS_SQL = single_rule_pairs_sql(8)

# The nine composite keys of every cleansed line.
COMPOSITE_KEYS_SQL = "SELECT id, batch, " + r"""
       first_name || '_' || last_name || '_' || RegIP AS Firstname_Lastname_RegIP,
       first_name || '_' || last_name || '_' || LastIP AS Firstname_Lastname_LastIP,
       first_name || '_' || last_name || '_' || username AS Firstname_Lastname_Username,
       first_name || '_' || DOB || '_' || City AS Firstname_DOB_City,
       first_name || '_' || Postcode AS Firstname_Postcode,
       first_name || '_' || MobilePhone AS Firstname_Mobilephone,
       DOB || '_' || Postcode AS DOB_Postcode,
       Address1 || '_' || Postcode AS Address1_Postcode,
       first_name || '_' || last_name || '_' || Address1 || '_' || City AS Firstname_Lastname_Address1_City
FROM (""" + CLEANSED_FEED_SQL + ")"

# Mobiles whose calling code differs from their region's.
PHONE_COUNTRY_MISMATCH_SQL = "WITH" + _BASE_CTES + r"""
SELECT c.Country, m.cc AS calling_code, count(*) AS records
FROM conformed c JOIN phone_plan p ON p.region = c.Country
JOIN mobile_clean m ON m.MobilePhone = c.MobilePhone AND m.Country = c.Country
WHERE m.mobile_clean IS NOT NULL AND m.cc <> p.calling_code
GROUP BY c.Country, m.cc"""

# Per country as written: records with usable email, landline and mobile.
CONTACT_QUALITY_SQL = "WITH" + _BASE_CTES + r""",
f AS (
    SELECT c.Country,
           coalesce(regexp_full_match(c.email, '[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+[.][a-zA-Z]*'), false) AS e,
           coalesce(length(replace(c.Landline, '-', '')) = 10, false) AS l,
           coalesce(m.mobile_valid, false) AS m
    FROM conformed c LEFT JOIN mobile_clean m ON m.MobilePhone = c.MobilePhone AND m.Country IS NOT DISTINCT FROM c.Country
)
SELECT Country, count(*) AS records, count(*) FILTER (WHERE e) AS valid_email, count(*) FILTER (WHERE l) AS valid_landline,
       count(*) FILTER (WHERE m) AS valid_mobile, count(*) FILTER (WHERE NOT (e OR l OR m)) AS no_contact
FROM f GROUP BY Country"""

# Per landed column: lines, nulls, distinct values, longest value.
_PROFILED = [
    "id", "Userid", "SkinID", "username", "first_name", "last_name", "email", "gender", "ip_address", "RegDate",
    "RegIP", "LastIP", "DOB", "Postcode", "MobilePhone", "Landline", "Address1", "City", "County", "Country",
    "SelfExcludedUntil", "Status", "batch", "source_file", "landed_at",
]
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS lines, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + ("CAST(NULL AS INTEGER)" if c == "landed_at" else f"CAST(max(length({c})) AS INTEGER)")
    + " AS max_length FROM customer_feed"
    for c in _PROFILED
)


# Files delivering a label again, and whether their lines equal the first delivery's.
REDELIVERED_FILES_SQL = r"""
WITH files AS (SELECT source_file, batch, min(landed_at) AS landed_at, count(*) AS lines FROM customer_feed GROUP BY ALL),
firsts AS (SELECT batch, min(landed_at) AS first_landed_at FROM customer_feed GROUP BY batch),
again AS (SELECT f.*, a.first_landed_at FROM files f JOIN firsts a USING (batch) WHERE f.landed_at > a.first_landed_at),
mine AS (SELECT g.source_file AS k, c.* EXCLUDE (source_file, landed_at), count(*) AS n
         FROM again g JOIN customer_feed c ON c.source_file = g.source_file GROUP BY ALL),
orig AS (SELECT g.source_file AS k, c.* EXCLUDE (source_file, landed_at), count(*) AS n
         FROM again g JOIN customer_feed c ON c.batch = g.batch AND c.landed_at = g.first_landed_at GROUP BY ALL),
diff AS (SELECT k FROM (SELECT * FROM mine EXCEPT SELECT * FROM orig) UNION SELECT k FROM (SELECT * FROM orig EXCEPT SELECT * FROM mine))
SELECT source_file, batch, landed_at, first_landed_at, lines, source_file NOT IN (SELECT k FROM diff) AS same_lines FROM again"""

# Standing counts.
ROW_COUNTS_SQL = _MASTER_CTES + r""",
rp AS (SELECT rule_no, count(*) AS n FROM (""" + BASE_RULE_PAIRS_SQL.replace("WITH" + _BASE_CTES + ",", "WITH ", 1) + r""") GROUP BY rule_no)
SELECT 'master_rows' AS measure, (SELECT count(*) FROM master) AS n
UNION ALL SELECT 'raw_lines', (SELECT count(*) FROM customer_feed)
UNION ALL SELECT 'pending_lines', (SELECT count(*) FROM customer_feed WHERE batch NOT IN (SELECT batch FROM batch_tracker))
UNION ALL SELECT 'entities', (SELECT count(DISTINCT EntityId) FROM master)
UNION ALL SELECT 'rule_' || r.rule_no, coalesce(rp.n, 0) FROM (SELECT unnest(range(1, 9)) AS rule_no) r LEFT JOIN rp USING (rule_no)"""

# Ten most frequent key values per rule over first-landed cleansed records.
HOT_KEYS_SQL = "WITH" + _BASE_CTES + r""",
k AS (
    SELECT 1 AS rule_no, [first_name, ip_address] AS key_parts FROM cleansed WHERE first_name IS NOT NULL AND ip_address IS NOT NULL
    UNION ALL SELECT 2, [first_name, username] FROM cleansed WHERE first_name IS NOT NULL AND username IS NOT NULL
    UNION ALL SELECT 3, [first_name, DOB, City] FROM cleansed WHERE first_name IS NOT NULL AND DOB IS NOT NULL AND City IS NOT NULL
    UNION ALL SELECT 4, [first_name, Postcode] FROM cleansed WHERE first_name IS NOT NULL AND Postcode IS NOT NULL
    UNION ALL SELECT 5, [DOB, Postcode] FROM cleansed WHERE DOB IS NOT NULL AND Postcode IS NOT NULL
    UNION ALL SELECT 6, [Address1, Postcode] FROM cleansed WHERE Address1 IS NOT NULL AND Postcode IS NOT NULL
    UNION ALL SELECT 7, [first_name, last_name, Address1, City] FROM cleansed WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND Address1 IS NOT NULL AND City IS NOT NULL
    UNION ALL SELECT 8, [first_name, MobilePhone] FROM cleansed WHERE first_name IS NOT NULL AND MobilePhone IS NOT NULL
),
c AS (SELECT rule_no, key_parts, count(*) AS records FROM k GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY rule_no ORDER BY records DESC, key_parts ASC) AS rank FROM c)
SELECT CAST(rule_no AS INTEGER) AS rule_no, CAST(rank AS INTEGER) AS rank, key_parts, records FROM r WHERE rank <= 10"""
