-- uses: rise_strand_levels
SELECT ssid, school_year, grade, school_name, scale_score, class_rank, quartile, performance,
    level['Measurement and Data and Geometry'] AS measurement_data_geometry_performance,
    level['Number and Operations - Fractions'] AS number_operations_fractions_performance,
    level['Number and Operations in Base Ten'] AS number_operations_base_ten_performance,
    level['Operations and Algebraic Thinking'] AS operations_algebraic_thinking_performance,
    level['Expressions and Equations'] AS expressions_equations_performance,
    level['Geometry/Statistics and Probability'] AS geometry_stats_probability_performance,
    level['Ratios and Proportional Relationships'] AS ratios_proportional_relationships_performance,
    level['The Number System'] AS the_number_system_performance,
    level['Geometry'] AS geometry_performance,
    level['Statistics and Probability'] AS statistics_probability_performance,
    level['Functions'] AS functions_performance,
    level['Geometry / The Number System'] AS geometry_the_number_system_performance
FROM rise_strand_levels WHERE subject = 'math'
