SELECT
    id,
    properties ->> 'firstname' AS firstname,
    properties ->> 'lastname' AS lastname,
    properties ->> 'email' AS email,
    properties ->> 'company' AS company,
    properties ->> 'lifecyclestage' AS lifecyclestage,
    read_time(properties ->> 'created_at') AS created_at,
    read_time(properties ->> 'modified_at') AS modified_at,
    fetched_at
FROM $crm_records WHERE object_type = 'contacts' AND recency = 1
