SELECT 'stages' AS dataset, count(*) AS entry_count FROM $stage_catalog
UNION ALL SELECT 'deal_properties', count(*) FROM $property_catalog WHERE object_type = 'deals'
UNION ALL SELECT 'contact_properties', count(*) FROM $property_catalog WHERE object_type = 'contacts'
UNION ALL SELECT 'company_properties', count(*) FROM $property_catalog WHERE object_type = 'companies'
UNION ALL SELECT 'owners', count(owner_def) FROM crm_catalog
UNION ALL SELECT 'deals', count(DISTINCT deal_id) FROM crm_deals
UNION ALL SELECT 'contacts', count(DISTINCT id) FROM $crm_records WHERE object_type = 'contacts'
UNION ALL SELECT 'companies', count(DISTINCT id) FROM $crm_records WHERE object_type = 'companies'
