SELECT DISTINCT Payment_Behaviour FROM features_financials
