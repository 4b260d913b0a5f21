-- uses: first_rise_rows
WITH prompts AS (
    SELECT *,
           @number{@cell{'Argument: Composition'}} AS argument,
           @number{@cell{'Informative: Composition'}} AS informative,
           coalesce(@number{@cell{'Argument: Conventions'}},
                    @number{@cell{'Informative: Conventions'}}) AS conventions,
           coalesce(@text{@cell{title || ' Score'}},
                    @text{@cell{title || ' Scale Score'}}) AS total,
           ': Conventions of Standard English' AS trait_1,
           ': Evidence and Elaboration' AS trait_2,
           ': Purpose, Focus, and Organization' AS trait_3
    FROM first_rise_rows WHERE subject = 'writing'
)
SELECT ssid, school_year, grade, school_name,
       if(total IS NULL, coalesce(argument, informative) + conventions, @number{total})
           AS writing_score,
       @smallint{@cell{'Informative' || trait_1}} AS informative_conventions,
       @smallint{@cell{'Informative' || trait_2}} AS informative_evidence_elaboration,
       @smallint{@cell{'Informative' || trait_3}} AS informative_purpose_focus_organization,
       @smallint{@cell{'Opinion' || trait_1}} AS opinion_conventions,
       @smallint{@cell{'Opinion' || trait_2}} AS opinion_evidence_elaboration,
       @smallint{@cell{'Opinion' || trait_3}} AS opinion_purpose_focus_organization,
       @smallint{@cell{'Argumentative' || trait_1}} AS argumentative_conventions,
       @smallint{@cell{'Argumentative' || trait_2}} AS argumentative_evidence_elaboration,
       @smallint{@cell{'Argumentative' || trait_3}} AS argumentative_purpose_focus_organization,
       coalesce(argument, informative) AS composition_score,
       conventions AS conventions_score,
       CASE WHEN informative IS NOT NULL THEN 'informative'
            WHEN argument IS NOT NULL THEN 'argument' END AS writing_prompt_type
FROM prompts
