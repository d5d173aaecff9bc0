-- Envelope country code to event-table region.
WITH {envelopes},
regions(code, region) AS (VALUES
  ('AF','south_asia'),('PK','south_asia'),('IN','south_asia'),('BD','south_asia'),('LK','south_asia'),
  ('NP','south_asia'),('MM','southeast_asia'),('TH','southeast_asia'),('PH','southeast_asia'),
  ('VN','southeast_asia'),('MY','southeast_asia'),('ID','southeast_asia'),('KH','southeast_asia'),
  ('CN','east_asia'),('TW','east_asia'),('JP','east_asia'),('KR','east_asia'),('KP','east_asia'),
  ('MN','east_asia'),('HK','east_asia'),('IL','middle_east'),('PS','middle_east'),('LB','middle_east'),
  ('SY','middle_east'),('IQ','middle_east'),('IR','middle_east'),('YE','middle_east'),('SA','middle_east'),
  ('AE','middle_east'),('QA','middle_east'),('BH','middle_east'),('KW','middle_east'),('OM','middle_east'),
  ('JO','middle_east'),('TR','middle_east'),('SD','africa'),('SS','africa'),('SO','africa'),('ET','africa'),
  ('KE','africa'),('NG','africa'),('CD','africa'),('CF','africa'),('ML','africa'),('BF','africa'),
  ('NE','africa'),('TD','africa'),('LY','africa'),('EG','africa'),('TN','africa'),('DZ','africa'),
  ('MA','africa'),('MZ','africa'),('ZA','africa'),('UG','africa'),('RW','africa'),('BI','africa'),
  ('AO','africa'),('GH','africa'),('SN','africa'),('CI','africa'),('SL','africa'),('LR','africa'),
  ('CM','africa'),('UA','europe'),('RU','europe'),('BY','europe'),('PL','europe'),('DE','europe'),
  ('FR','europe'),('GB','europe'),('IT','europe'),('ES','europe'),('RO','europe'),('GR','europe'),
  ('RS','europe'),('XK','europe'),('BA','europe'),('HR','europe'),('ME','europe'),('MK','europe'),
  ('AL','europe'),('MD','europe'),('GE','europe'),('AM','europe'),('AZ','europe'),('BE','europe'),
  ('NL','europe'),('CH','europe'),('AT','europe'),('SE','europe'),('NO','europe'),('FI','europe'),
  ('DK','europe'),('US','north_america'),('CA','north_america'),('MX','north_america'),
  ('GT','central_america'),('HN','central_america'),('SV','central_america'),('NI','central_america'),
  ('CR','central_america'),('PA','central_america'),('HT','caribbean'),('CU','caribbean'),
  ('DO','caribbean'),('JM','caribbean'),('CO','south_america'),('VE','south_america'),
  ('BR','south_america'),('AR','south_america'),('CL','south_america'),('PE','south_america'),
  ('EC','south_america'),('BO','south_america'),('PY','south_america'),('UY','south_america'),
  ('GY','south_america'),('AU','oceania'),('NZ','oceania'),('PG','oceania'),('FJ','oceania')
)
SELECT e.topic, e.kafka_partition, e.seq, e.country_code,
       CASE WHEN e.country_code IS NULL OR e.country_code = '' THEN 'unknown'
            ELSE coalesce(r.region, 'other') END AS region
FROM envelopes e LEFT JOIN regions r ON upper(e.country_code) = r.code
