-- Free-text class and confidence: distinct keyword hits per class, first
-- class in priority order with a hit wins.
WITH {envelopes},
texts AS (
  SELECT topic, kafka_partition, seq,
         CASE WHEN raw_text IS NOT NULL AND raw_text <> '' THEN raw_text ELSE coalesce(title, '') END AS txt
  FROM envelopes
),
hits AS (
  SELECT *, lower(txt) AS lt FROM texts
),
counted AS (
  SELECT topic, kafka_partition, seq, txt,
    len(list_filter(['terrorist', 'terrorism', 'isis', 'isil', 'al-qaeda', 'al qaeda',
      'boko haram', 'al-shabaab', 'al shabaab', 'suicide bomb', 'car bomb', 'ied',
      'improvised explosive', 'jihad', 'jihadist', 'extremist', 'radicalize', 'radicalise',
      'lone wolf', 'hostage'], lambda k: contains(lt, k))) AS h_terrorism,
    len(list_filter(['protest', 'protester', 'protestor', 'demonstration', 'demonstrator',
      'rally', 'march', 'uprising', 'civil disobedience', 'riot', 'rioter', 'unrest', 'dissent',
      'strike action', 'general strike', 'tear gas', 'water cannon', 'rubber bullet'],
      lambda k: contains(lt, k))) AS h_protest,
    len(list_filter(['earthquake', 'tsunami', 'hurricane', 'typhoon', 'cyclone', 'tornado',
      'flood', 'flooding', 'wildfire', 'forest fire', 'bushfire', 'volcanic', 'volcano',
      'eruption', 'landslide', 'mudslide', 'drought', 'famine', 'pandemic', 'epidemic',
      'outbreak'], lambda k: contains(lt, k))) AS h_disaster,
    len(list_filter(['war', 'warfare', 'armed conflict', 'military', 'troops', 'soldiers',
      'airstrike', 'air strike', 'bombing', 'bombard', 'shelling', 'shell', 'artillery',
      'missile', 'rocket', 'drone strike', 'invasion', 'invade', 'offensive',
      'counteroffensive', 'battle', 'combat', 'fighting', 'firefight', 'clash', 'kill',
      'killed', 'casualty', 'casualties', 'fatality', 'fatalities', 'wounded', 'injured',
      'dead', 'death toll', 'siege', 'blockade', 'ceasefire', 'cease-fire', 'truce', 'rebel',
      'insurgent', 'insurgency', 'militia', 'guerrilla', 'genocide', 'ethnic cleansing',
      'massacre', 'atrocity', 'weapons', 'ammunition', 'arms', 'warplane', 'tank', 'sniper',
      'ambush', 'raid', 'assault', 'attack', 'attacked'], lambda k: contains(lt, k))) AS h_conflict,
    len(list_filter(['election', 'vote', 'voting', 'ballot', 'referendum', 'coup',
      'coup d''etat', 'martial law', 'state of emergency', 'sanction', 'sanctions', 'embargo',
      'diplomat', 'diplomacy', 'treaty', 'agreement', 'peace deal', 'negotiation', 'parliament',
      'congress', 'senate', 'legislation', 'president', 'prime minister', 'government', 'annex',
      'annexation', 'sovereignty', 'territorial', 'nuclear deal', 'arms control',
      'disarmament'], lambda k: contains(lt, k))) AS h_political
  FROM hits
)
SELECT topic, kafka_partition, seq,
  CASE WHEN txt = '' THEN 'other' WHEN h_terrorism > 0 THEN 'terrorism'
       WHEN h_protest > 0 THEN 'protest' WHEN h_disaster > 0 THEN 'disaster'
       WHEN h_conflict > 0 THEN 'conflict' WHEN h_political > 0 THEN 'political'
       ELSE 'other' END AS event_type,
  CAST(CASE WHEN txt = '' THEN 10
       WHEN h_terrorism > 0 THEN least(75 + 5 * (h_terrorism - 1), 95)
       WHEN h_protest > 0 THEN least(70 + 5 * (h_protest - 1), 95)
       WHEN h_disaster > 0 THEN least(75 + 5 * (h_disaster - 1), 95)
       WHEN h_conflict > 0 THEN least(65 + 5 * (h_conflict - 1), 95)
       WHEN h_political > 0 THEN least(60 + 5 * (h_political - 1), 95)
       ELSE 10 END AS DOUBLE) / 100 AS confidence
FROM counted
