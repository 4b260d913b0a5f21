-- uses: rise_strand_levels
SELECT ssid, school_year, grade, school_name, scale_score, class_rank, quartile, performance,
    level['Energy Transfer'] AS energy_transfer_performance,
    level['Observable Patterns in the Sky'] AS observable_patterns_sky_performance,
    level['Organisms Functioning in Their Environment']
        AS organisms_functioning_environment_performance,
    level['Wave Patterns'] AS wave_patterns_performance,
    level['Characteristics and Interactions of Earth''s Systems']
        AS earth_systems_characteristics_performance,
    level['Cycling of Matter in Ecosystems'] AS cycling_matter_ecosystems_performance,
    level['Properties and Changes of Matter'] AS properties_changes_matter_performance,
    level['Earth''s Weather Patterns and Climate'] AS weather_patterns_climate_performance,
    level['Energy Affects Matter'] AS energy_affects_matter_performance,
    level['Stability and Change in Ecosystems'] AS stability_change_ecosystems_performance,
    level['Structure and Motion within the Solar System']
        AS structure_motion_solar_system_performance,
    level['Changes in Species Over Time'] AS changes_species_over_time_performance,
    level['Changes to Earth Over Time'] AS changes_earth_over_time_performance,
    level['Forces are Interactions Between Matter'] AS forces_interactions_matter_performance,
    level['Reproduction and Inheritance'] AS reproduction_inheritance_performance,
    level['Structure and Function of Life'] AS structure_function_life_performance,
    level['Energy is Stored and Transferred in Physical Systems']
        AS energy_stored_transferred_performance,
    level['Interactions with Natural Systems and Resources']
        AS interactions_natural_systems_performance,
    level['Life Systems Store and Transfer Matter and Energy']
        AS life_systems_matter_energy_performance,
    level['Matter and Energy Interact in the Physical World']
        AS matter_energy_physical_world_performance
FROM rise_strand_levels WHERE subject = 'science'
